"""Exact duplicates by most-significant-digit radix partitioning.

Documents are split by their leading bytes, then each group that still holds more
than one document is split by its next bytes, and so on. A group is settled when it
holds one document (unique) or when its documents have ended (equal byte for byte).
No digest decides anything. Digits grow 16-fold from level to level, so the number of
levels is logarithmic in the longest shared text, and only documents that share
everything read so far are carried on.

A group is never gathered: its size and smallest member come from partial
aggregates, and rows learn them through a join whose skewed partitions Spark splits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairscore.llm.common import stored, text_bytes

FIRST_DIGIT = 128
GROWTH = 16


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                first_digit: int = FIRST_DIGIT) -> DataFrame:
    """``id, text_sha256, keep_id, group_size`` for every row whose text another row has too.

    ``keep_id`` is the largest id of the group (NULL if all its ids are NULL). A NULL text
    counts as empty. The digest only tells apart rows that repeat an id.
    """
    text = text_bytes(text_col)
    active = docs.select(F.col(id_col).alias("id"), F.sha2(text, 256).alias("text_sha256"),
                         F.lit(0).cast("long").alias("group"), text.alias("rest"))
    settled, width = [], first_digit
    while True:
        rows = active.withColumn("digit", F.substring("rest", 1, width))
        groups = stored(rows.groupBy("group", "digit")
                        .agg(F.count(F.lit(1)).alias("group_size"), F.max("id").alias("keep_id"))
                        .where("group_size > 1")
                        .withColumn("next_group", F.monotonically_increasing_id()), "radix-groups")
        split = stored(rows.join(groups, ["group", "digit"]).select(
            "id", "text_sha256", "keep_id", "group_size", F.col("next_group").alias("group"),
            F.expr(f"substring(rest, {width + 1})").alias("rest"),
            (F.octet_length("digit") < width).alias("ended")), "radix-level")
        settled.append(split.where("ended").select("id", "text_sha256", "keep_id", "group_size"))
        active = split.where("not ended").select("id", "text_sha256", "group", "rest")
        if active.isEmpty():
            return reduce(DataFrame.unionByName, settled)
        width *= GROWTH


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the largest id stays. Rows that repeat both id and text
    count in ``group_size`` and share one verdict; rows with a NULL id are kept only where
    no row with an id has their text.
    """
    members = copy_groups(docs, id_col, text_col).distinct()
    rows = docs.select(id_col, F.sha2(text_bytes(text_col), 256).alias("text_sha256"))
    joined = rows.join(members, rows[id_col].eqNullSafe(members["id"])
                       & (rows["text_sha256"] == members["text_sha256"]), "left")
    single = members["group_size"].isNull()
    keep_id = F.when(single, rows[id_col]).otherwise(members["keep_id"])
    return joined.select(
        rows[id_col], keep_id.alias("keep_id"), F.coalesce(members["group_size"], F.lit(1)).alias("group_size"),
        rows[id_col].eqNullSafe(keep_id).alias("kept"), rows["text_sha256"])


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, of which one row of each group of equal texts stays.

    That is the row with the largest id; of rows that repeat this id too, any one.
    """
    members = copy_groups(docs, id_col, text_col)
    stays = F.col("id").eqNullSafe(F.col("keep_id"))
    repeated = members.where(stays).groupBy("id", "text_sha256").count().where("count > 1").drop("count")
    gone = members.where(~stays).select("id", "text_sha256").distinct()
    digest = F.sha2(text_bytes(docs[text_col]), 256)

    def joined(other: DataFrame, how: str) -> DataFrame:
        return docs.join(other, docs[id_col].eqNullSafe(other["id"]) & (digest == other["text_sha256"]), how)

    if repeated.isEmpty():
        return joined(gone, "left_anti")
    one_each = joined(repeated, "left_semi").dropDuplicates([id_col, text_col])
    return joined(gone.unionByName(repeated), "left_anti").unionByName(one_each)
