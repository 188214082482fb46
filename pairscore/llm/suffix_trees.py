"""Removal of passages that an earlier document holds, by prefix-partitioned suffix trees.

A passage counts from ``window`` words on. The suffixes of all documents are split into groups that
share a run of words, each group fits a task, and its suffixes form a subtree of which only
the nodes at depth ``window`` matter: two suffixes below one such node begin with the same passage.

1. Every window is filed under one of its short runs (see ``repeats``). Runs that no smaller id
   has are leaves with nothing to compare, and are dropped before any text travels.
2. The remaining windows travel as fragments, neighbouring windows of a run together, to their
   run's group. In order of ids, the first document to reach a node owns it; later ones lose
   the passage.

What a batch of documents can settle by itself isn't sent: of a run or fragment that many of them
share, only the one with the smallest id travels, so a passage that a third of all documents hold
makes no large group. Texts that share only a run and go on differently would still do so: the windows
of the most frequent runs are therefore dealt one by one, each to the group of its equals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairscore.llm.common import text_bytes
from pairscore.llm.repeats import covered, filed_windows, mixed, spans

WINDOW = 13
RUN = 6
NO_ID = (1 << 63) - 1
#: A run is frequent if this many documents of a batch have it, and one in FREQUENT_SHARE.
FREQUENT_DOCUMENTS = 8
FREQUENT_SHARE = 200
#: As many frequent runs are known to every task, 8 bytes each.
FREQUENT_RUNS = 100_000


def _tokens(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _by_id(ids: np.ndarray, keys: np.ndarray) -> pd.DataFrame:
    order = np.argsort(ids, kind="stable")
    ids, keys = ids[order], keys[order]
    starts = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1))
    return pd.DataFrame({"id": ids[starts], "keys": [keys[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(ids)])]})


def _packed(ids: np.ndarray, keys: np.ndarray, by: np.ndarray, parts: int) -> pd.DataFrame:
    """Ids and keys in one row for each part that ``by`` deals them to."""
    part = (mixed(by.view(np.uint64)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    found, starts = np.unique(part[order], return_index=True)
    dealt = np.split(order, starts[1:]) if len(found) else []
    return pd.DataFrame({"part": found, "ids": [ids[x].tobytes() for x in dealt], "keys": [keys[x].tobytes() for x in dealt]})


def _unpacked(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(rows["ids"]), np.int64), np.frombuffer(b"".join(rows["keys"]), np.uint64)


def _shared(ids: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids and keys by key, which of them are the first of their key, and which aren't its only one."""
    order = np.lexsort((ids, keys))
    ids, keys = ids[order], keys[order]
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    return ids, keys, first, ~(first & np.r_[first[1:], True][:len(keys)])


def _runs_of(text: bytes, window: int, run: int) -> np.ndarray:
    """The distinct runs that a text's windows are filed under."""
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *(keys for keys, _, _ in filed_windows(_tokens(text.split()), window, run))]))


def _frequent(batches: Iterator[pd.DataFrame], window: int, run: int) -> Iterator[pd.DataFrame]:
    """``key, n``: the runs that a good part of a batch's documents have."""
    for batch in batches:
        keys, n = np.unique(np.concatenate([_runs_of(text, window, run) for text in batch["text"]]), return_counts=True)
        often = n >= max(FREQUENT_DOCUMENTS, len(batch) / FREQUENT_SHARE)
        yield pd.DataFrame({"key": keys[often].view(np.int64), "n": n[often]})


def _frequent_runs(rows: DataFrame, window: int, run: int) -> np.ndarray:
    """The most frequent runs of all documents, in order.

    They only decide how windows are dealt to tasks, not which are found. A run that many documents have is frequent in some batch.
    """
    counted = rows.mapInPandas(lambda b: _frequent(b, window, run), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    most = counted.orderBy(F.desc("n"), "key").limit(FREQUENT_RUNS).select("key").toPandas()
    return np.sort(most["key"].to_numpy(np.int64).view(np.uint64))


def _runs(batches: Iterator[pd.DataFrame], window: int, run: int, parts: int) -> Iterator[pd.DataFrame]:
    """Each batch's distinct runs, dealt by run, and those that the batch itself finds to be
    shared (``settled``), dealt by document."""
    for batch in batches:
        found = [_runs_of(text, window, run) for text in batch["text"]]
        ids = np.repeat(batch["id"].to_numpy(np.int64), [len(keys) for keys in found])
        ids, keys, first, shared = _shared(ids, np.concatenate(found))
        yield _packed(ids[shared], keys[shared], ids[shared], parts).assign(settled=True)
        yield _packed(ids[first], keys[first], keys[first], parts).assign(settled=False)


def _shared_runs(batches: Iterator[pd.DataFrame], parts: int) -> Iterator[pd.DataFrame]:
    """The runs of a part that more than one document has, dealt by document."""
    asked = []
    for batch in batches:
        yield batch.loc[batch["settled"], ["part", "ids", "keys"]]
        asked.append(batch.loc[~batch["settled"], ["ids", "keys"]])
    if asked:
        ids, keys, _, shared = _shared(*_unpacked(pd.concat(asked)))
        yield _packed(ids[shared], keys[shared], ids[shared], parts)


def _runs_of_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``id, keys``: one row per document of a part."""
    held = list(batches)
    if held:
        yield _by_id(*_unpacked(pd.concat(held)))


def _fragments(batches: Iterator[pd.DataFrame], window: int, run: int, frequent: Broadcast) -> Iterator[pd.DataFrame]:
    """``key, id, digest, first, more, windows, words``; without words where a smaller id of the batch has the same.

    Those need no comparison, so they are joined to long stretches and dealt by document. The key is the run's
    or, if that is frequent, a hash of the single window. Words that a document repeats travel once, with
    the other places where they start in ``more``.
    """
    for batch in batches:
        seen, rows = {}, []
        for row in batch.sort_values("id").itertuples():
            words, wanted = row.text.split(), np.frombuffer(row.keys, np.uint64)
            settled, own = np.zeros(max(len(words) - window + 1, 0), bool), {}
            for keys, first, end in filed_windows(_tokens(words), window, run):
                split = np.searchsorted(frequent.value, keys, "right") > np.searchsorted(frequent.value, keys)
                for i in np.flatnonzero(np.isin(keys, wanted)):
                    size = 1 if split[i] else int(end[i] - first[i])
                    for a in range(int(first[i]), int(end[i]), size):
                        fragment = b" ".join(words[a:a + size - 1 + window])
                        if seen.setdefault(fragment, row.id) < row.id:
                            settled[a:a + size] = True
                        else:
                            key = xxhash.xxh3_64_intdigest(fragment) - (1 << 63) if split[i] else int(keys[i].view(np.int64))
                            own.setdefault(fragment, (key, size, []))[2].append(a)
            rows += [(key, row.id, row.digest, at[0], np.array(at[1:], np.int32).tobytes() if len(at) > 1 else None, size, fragment)
                     for fragment, (key, size, at) in own.items()]
            rows += [(row.id, row.id, row.digest, a, None, b + 1 - window - a, None) for a, b in spans(settled, window)]
        yield pd.DataFrame(rows, columns=["key", "id", "digest", "first", "more", "windows", "words"])


def _subtrees(batches: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    """Spans of words that a smaller id holds. Rows come by run and id."""
    group, owners = None, {}
    for batch in batches:
        found = []
        for key, id_, digest, first, more, windows, fragment in zip(*(batch[c].tolist() for c in batch.columns)):
            if fragment is None:
                found.append((id_, digest, first, first + windows - 1 + window))
                continue
            if key != group:
                group, owners = key, {}
            words = fragment.split(b" ")
            late = [owners.setdefault(b" ".join(words[i:i + window]), id_) < id_ for i in range(windows)]
            if any(late):
                gone = [(0, windows - 1 + window)] if all(late) else spans(np.array(late), window)
                found += [(id_, digest, at + a, at + b) for at in (first, *np.frombuffer(more or b"", np.int32).tolist()) for a, b in gone]
        yield pd.DataFrame(found, columns=["id", "digest", "start", "end"])


def _kept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for row in batch.itertuples():
            words = row.text.split()
            mine = [(s["start"], s["end"]) for s in row.spans if s["digest"] == row.digest] if row.spans is not None else []
            left = [w for w, out in zip(words, covered(len(words), *zip(*mine))) if not out] if mine else words
            rows.append((row.id, len(words), len(words) - len(left), b" ".join(left)))
        yield pd.DataFrame(rows, columns=["id", "n_words", "n_removed", "kept"])


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                              run: int = RUN) -> DataFrame:
    """``id_col, n_words, n_removed, kept``, one row per document.

    Every word that lies in ``window`` consecutive words which also occur in a document with a smaller id
    is removed; ``kept`` (binary) has the other words, joined by single spaces. All passages are
    judged on the texts as given. A NULL text has no words. Rows with a NULL id come after all
    others and don't remove anything from each other, nor do rows with equal ids.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), text_bytes(text_col).alias("text"))
    packed = "part int, ids binary, keys binary"
    shared = (rows.mapInPandas(lambda b: _runs(b, window, run, parts), f"{packed}, settled boolean")
              .repartition(parts, "part").mapInPandas(lambda b: _shared_runs(b, parts), packed)
              .repartition(parts, "part").mapInPandas(_runs_of_documents, "id long, keys binary"))
    # Rows may repeat an id, so a text is known by its id and digest.
    digest = F.xxhash64("text").alias("digest")
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent_runs(rows.select("text"), window, run))
    fragments = rows.join(shared, "id").select("id", digest, "text", "keys").mapInPandas(
        lambda b: _fragments(b, window, run, frequent), "key long, id long, digest long, first int, more binary, windows int, words binary")
    spans_of = (fragments.repartition("key").sortWithinPartitions("key", "id")
                .mapInPandas(lambda b: _subtrees(b, window), "id long, digest long, start int, end int")
                .groupBy("id").agg(F.collect_set(F.struct("digest", "start", "end")).alias("spans")))
    # Both joins take the texts by id alone, so that Spark shuffles them once and reads them twice.
    kept = rows.join(spans_of, "id", "left").select("id", digest, "text", "spans").mapInPandas(
        _kept, "id long, n_words long, n_removed long, kept binary")
    return kept.select(F.nullif("id", F.lit(NO_ID)).cast(docs.schema[id_col].dataType).alias(id_col), "n_words", "n_removed", "kept")
