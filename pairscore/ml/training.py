"""Data-parallel AdamW on mean absolute error.

Each optimiser step is one Spark aggregation over the step's rows: the
mean L1 subgradient g = mean(sign(w·x − y) · x) and the loss at the
current weights. Only the weight vector and the two moment vectors live on
the driver; it applies (Loshchilov & Hutter, 2019)

    w ← w · (1 − lr·λ);  m ← β1·m + (1 − β1)·g;  v ← β2·v + (1 − β2)·g²
    w ← w − lr · m̂ / (√v̂ + ε),  m̂ = m / (1 − β1^t),  v̂ = v / (1 − β2^t)

A step reads only its own rows: mini-batch epochs are laid out on storage
sorted by epoch and batch.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairscore.ml.model import linear


@dataclass
class AdamW:
    """AdamW settings. ``decay_to`` > 0 with ``total_steps`` set decays the
    rate linearly from ``lr`` to ``lr · decay_to`` over the run; the default
    keeps the rate constant."""
    lr: float = 0.1
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-8
    weight_decay: float = 0.01
    decay_to: float = 1.0
    total_steps: int = 0

    def rate(self, t: int) -> float:
        if self.decay_to >= 1.0 or self.total_steps <= 1:
            return self.lr
        frac = min(1.0, (t - 1) / (self.total_steps - 1))
        return self.lr * (1.0 - (1.0 - self.decay_to) * frac)

    def settings(self) -> dict:
        return {"lr": self.lr, "beta1": self.beta1, "beta2": self.beta2, "eps": self.eps,
                "weight_decay": self.weight_decay, "decay_to": self.decay_to, "total_steps": self.total_steps}


class AdamWState:
    def __init__(self, n: int, opt: AdamW):
        self.opt = opt
        self.w = [0.0] * n
        self.m = [0.0] * n
        self.v = [0.0] * n
        self.t = 0

    def step(self, g: list[float]) -> list[float]:
        o = self.opt
        self.t += 1
        lr = o.rate(self.t)
        self.w = [w * (1 - lr * o.weight_decay) for w in self.w]
        self.m = [o.beta1 * m + (1 - o.beta1) * gi for m, gi in zip(self.m, g)]
        self.v = [o.beta2 * v + (1 - o.beta2) * gi * gi for v, gi in zip(self.v, g)]
        bc1 = 1 - o.beta1 ** self.t
        bc2 = 1 - o.beta2 ** self.t
        self.w = [w - lr * (m / bc1) / (math.sqrt(v / bc2) + o.eps)
                  for w, m, v in zip(self.w, self.m, self.v)]
        return self.w


def gradient_and_loss(rows: DataFrame, weights, n: int) -> tuple[list[float], float, int]:
    """Mean L1 subgradient and mean absolute error of ``rows`` (columns _x, label)."""
    r = linear(weights) - F.col("label")
    s = F.signum(r)
    out = rows.agg(*[F.avg(s * F.element_at("_x", i + 1)).alias(f"g{i}") for i in range(n)],
                   F.avg(F.abs(r)).alias("l1"), F.count(F.lit(1)).alias("rows")).first()
    g = [float(out[f"g{i}"] or 0.0) for i in range(n)]
    return g, (None if out["l1"] is None else float(out["l1"])), int(out["rows"])


def mean_abs_error(rows: DataFrame, weights) -> float | None:
    v = rows.agg(F.avg(F.abs(linear(weights) - F.col("label")))).first()[0]
    return None if v is None else float(v)


def fit_full_batch(rows: DataFrame, n: int, steps: int, opt: AdamW) -> tuple[list[float], list[dict]]:
    """``steps`` full-batch AdamW steps from zero weights.

    Returns the final weights and one record per step with the loss after
    that step and the weights. One aggregation per step gives the gradient
    at the current weights and the loss after the previous step.
    """
    state = AdamWState(n, opt)
    history = []
    for step in range(1, steps + 1):
        g, loss_before, _ = gradient_and_loss(rows, state.w, n)
        if step > 1:
            history[-1]["l1"] = loss_before
        w = state.step(g)
        history.append({"step": step, "l1": None, "weights": list(w)})
    history[-1]["l1"] = mean_abs_error(rows, state.w)
    return state.w, history


def fit_together(rows: DataFrame, n: int | list[int], steps: int, opts: list[AdamW], parts: list | None = None) -> list[list[list[float]]]:
    """Full-batch fits of several models at once: one aggregation per step serves all of them.

    Model i uses the settings ``opts[i]`` and, if ``parts`` is given, only the rows where the
    condition ``parts[i]`` holds. With a list ``n``, model i uses the first ``n[i]`` features.
    Returns each model's weights after every step.
    """
    sizes = [n] * len(opts) if isinstance(n, int) else n
    states = [AdamWState(size, o) for size, o in zip(sizes, opts)]
    parts = parts or [F.lit(True)] * len(opts)
    history = [[] for _ in opts]
    for _ in range(steps):
        aggs = []
        for i, (state, part) in enumerate(zip(states, parts)):
            sign = F.when(part, F.signum(linear(state.w) - F.col("label")))
            aggs += [F.avg(sign * F.element_at("_x", j + 1)).alias(f"g{i}_{j}") for j in range(sizes[i])]
        out = rows.agg(*aggs).first()
        for i, state in enumerate(states):
            history[i].append(list(state.step([float(out[f"g{i}_{j}"] or 0.0) for j in range(sizes[i])])))
    return history
