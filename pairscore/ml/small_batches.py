"""Training with small batches, many steps to a job.

Steps on batches of a few rows depend on each other, so they can't run side by side, and one Spark job for each
would cost far more than the step. Instead a job takes a stretch of consecutive batches: one task reads
its rows in order and makes all their steps. What it logs is written, and the last entry, which holds
the optimiser's whole state, starts the next stretch. A task never holds more than some rows
of its stretch, and a lost executor costs no more than that stretch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairscore.ml.training import AdamW, AdamWState
from pairscore.session import work_path

#: Rows that one task trains on before it hands over.
STRETCH_ROWS = 1 << 20
LOG = "step int, rows int, train_loss double, weights array<double>, m array<double>, v array<double>"


def _steps(x: np.ndarray, y: np.ndarray, starts: np.ndarray, state: AdamWState) -> Iterator[tuple]:
    for a, b in zip(starts, [*starts[1:], len(y)]):
        # Sums of the same rows in the same order, whatever else is in the arrays.
        apart = np.array([float(np.dot(row, state.w)) for row in x[a:b]]) - y[a:b]
        state.step((np.sign(apart)[:, None] * x[a:b]).mean(axis=0).tolist())
        yield state.t, b - a, float(np.abs(apart).mean()), list(state.w), list(state.m), list(state.v)


def train_small_batches(rows: DataFrame, weights: Sequence[float], opt: AdamW, batch_size: int,
                        stretch_rows: int = STRETCH_ROWS) -> DataFrame:
    """One AdamW step for each batch, from ``weights``: ``step, rows, train_loss, weights, m, v`` (see ``LOG``).

    ``rows`` has ``row_idx`` (from 0, without gaps), ``batch_id``, ``label`` and ``_x``, and should be stored in order,
    so that a stretch reads only its own part. The loss is that before the step, the rest is as the step leaves it.
    """
    spark = rows.sparkSession
    path, batches = work_path(spark, "small_batches", unique=True), max(1, stretch_rows // batch_size)
    n = rows.agg(F.max("batch_id")).first()[0]
    start = (0, list(weights), [0.0] * len(weights), [0.0] * len(weights))

    def stretch(start: tuple):
        def work(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            state, held = AdamWState(len(start[1]), opt), None
            state.t, state.w, state.m, state.v = start
            columns = [field.split()[0] for field in LOG.split(", ")]

            def made(part: pd.DataFrame) -> pd.DataFrame:
                batch = part["batch_id"].to_numpy()
                starts = np.flatnonzero(np.diff(batch, prepend=batch[0] - 1))
                return pd.DataFrame(_steps(np.stack(part["_x"].to_numpy()), part["label"].to_numpy(), starts, state), columns=columns)
            for part in parts:
                held = part if held is None else pd.concat([held, part], ignore_index=True)
                last = held["batch_id"] == held["batch_id"].iloc[-1]  # more of it may follow
                if not last.all():
                    yield made(held[~last])
                    held = held[last].reset_index(drop=True)
            if held is not None:
                yield made(held)
        return work

    for i, first in enumerate(range(0, -1 if n is None else n + 1, batches)):
        mine = rows.where(F.col("batch_id").between(first, first + batches - 1)).select("row_idx", "batch_id", "label", "_x")
        log = f"{path}/stretch={i:08d}"
        mine.repartitionByRange(1, "row_idx").sortWithinPartitions("row_idx").mapInPandas(stretch(start), LOG).write.parquet(log)
        start = tuple(spark.read.parquet(log).select(F.max_by(F.struct("step", "weights", "m", "v"), "step")).first()[0])
    if n is None:
        return spark.createDataFrame([], LOG)
    return spark.read.schema(LOG).parquet(path).select(*[field.split()[0] for field in LOG.split(", ")])
