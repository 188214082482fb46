"""Weights of a mean of several models' scores that fit the labels best.

The sum of squared errors depends on the rows only through the sums of products of scores and labels, which
one aggregation gives, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pulls equally good weights together, so that the evenest of them win.
EVEN = 1e-10


def best_mean(products: np.ndarray, with_label: np.ndarray) -> np.ndarray:
    """The weights w, none negative, with sum 1, that minimise w'Pw - 2w'l; the evenest ones if there are several.

    An active-set search: solve for the models that count, drop one that would go below zero, let in the one
    that would lower the error most.
    """
    m = len(with_label)
    scale = np.trace(products) / m or 1.0
    p, l = products / scale + EVEN * np.eye(m), with_label / scale
    w, counts = np.full(m, 1 / m), np.ones(m, bool)
    for _ in range(100 * m):
        inside = np.flatnonzero(counts)
        system = np.block([[p[np.ix_(inside, inside)], np.ones((len(inside), 1))], [np.ones((1, len(inside))), np.zeros((1, 1))]])
        solved = np.linalg.solve(system, np.append(l[inside], 1.0))
        aim = np.zeros(m)
        aim[inside] = solved[:-1]
        below = np.flatnonzero(aim < 0)
        if len(below):
            steps = w[below] / (w[below] - aim[below])
            w = np.maximum(w + steps.min() * (aim - w), 0)
            counts[below[steps.argmin()]] = False
            w[~counts] = 0
            continue
        w, slope = aim, p @ aim - l + solved[-1]
        slope[counts] = 0
        if slope.min() > -1e-12:
            break
        counts[slope.argmin()] = True
    return w


def fit_weights(rows: DataFrame, scores: Sequence[str], label: str) -> tuple[np.ndarray, float | None]:
    """The best weights of the score columns, and the mean squared error of their mean (None without rows).

    Without rows all weights are equal. Weights below one millionth become 0.
    """
    pairs = [(i, j) for i in range(len(scores)) for j in range(i, len(scores))]
    sums = rows.agg(*[F.sum(F.col(scores[i]) * F.col(scores[j])) for i, j in pairs],
                    *[F.sum(F.col(s) * F.col(label)) for s in scores], F.sum(F.col(label) * F.col(label)), F.count(F.lit(1))).first()
    products, n = np.zeros((len(scores), len(scores))), sums[-1]
    if not n:
        return np.full(len(scores), 1 / len(scores)), None
    for (i, j), value in zip(pairs, sums):
        products[i, j] = products[j, i] = value / n
    with_label = np.array(sums[len(pairs):-2], float) / n
    weights = best_mean(products, with_label)
    weights[weights < 1e-6] = 0
    return weights, float(weights @ products @ weights - 2 * weights @ with_label + sums[-2] / n)
