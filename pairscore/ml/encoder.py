"""Batch scoring with a pretrained sentence-pair network.

Prepared rows (fixed-length ``input_ids`` and ``attention_mask``) are fed to
the network in Arrow batches on the executors through
``pyspark.ml.functions.predict_batch_udf``; each Python worker loads the
network once and reuses it for every batch. The network is either an ONNX
file (run with onnxruntime; inputs are matched by name, the first output is
the score) or any factory returning a numpy function of (ids, mask).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def onnx_predictor(path: str) -> Callable[[], Callable]:
    """Factory for an onnxruntime session over ``path`` (shipped with ``addFile``
    or on a shared file system)."""
    def make():
        import onnxruntime as ort
        sess = ort.InferenceSession(path, providers=["CPUExecutionProvider"])
        names = [i.name for i in sess.get_inputs()]

        def predict(ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
            feeds = {}
            for name in names:
                feeds[name] = (mask if "mask" in name else ids).astype(np.int64)
            out = sess.run(None, feeds)[0]
            return np.asarray(out, dtype=np.float32).reshape(len(ids), -1)[:, 0]
        return predict
    return make


def hashed_embedding_predictor(vocab_size: int, sep_id: int, dim: int = 64, seed: int = 42) -> Callable[[], Callable]:
    """A small stand-in encoder: seeded random token embeddings, mean-pooled per
    sentence (split at the first separator), scored as 5 · max(cosine, 0).

    It exercises the batch-inference route when no trained network is at
    hand; its scores carry no learned meaning.
    """
    def make():
        table = np.random.default_rng(seed).standard_normal((vocab_size, dim)).astype(np.float32)

        def predict(ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
            ids = ids.astype(np.int64)
            valid = (mask > 0)
            is_sep = (ids == sep_id) & valid
            # Position of the first separator after the opening id.
            sep_seen = np.cumsum(is_sep[:, 1:], axis=1) > 0
            first = np.concatenate([np.zeros((len(ids), 1), bool), ~sep_seen], axis=1) & valid & ~is_sep
            second = np.concatenate([np.zeros((len(ids), 1), bool), sep_seen], axis=1) & valid & ~is_sep
            first[:, 0] = False
            emb = table[np.clip(ids, 0, vocab_size - 1)]
            a = (emb * first[..., None]).sum(1)
            b = (emb * second[..., None]).sum(1)
            den = np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1)
            cos = np.divide((a * b).sum(1), den, out=np.zeros(len(ids), np.float32), where=den > 0)
            return (5.0 * np.maximum(cos, 0.0)).astype(np.float32)
        return predict
    return make


def score_with_encoder(df: DataFrame, make_predict_fn: Callable[[], Callable], max_length: int,
                       batch_size: int = 64, out: str = "prediction") -> DataFrame:
    """Add the network's score for every prepared row."""
    udf = predict_batch_udf(make_predict_fn, return_type=T.FloatType(), batch_size=batch_size,
                            input_tensor_shapes=[[max_length], [max_length]])
    return df.withColumn(out, udf(F.col("input_ids"), F.col("attention_mask")))
