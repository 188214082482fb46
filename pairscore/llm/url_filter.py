"""URL filter: rules for hosts and paths, and a classifier for the addresses they don't cover.

Host names run words together. A unigram Viterbi search splits each distinct name into the
likeliest words, by the counts of words in the pages themselves. Multinomial naive Bayes then
scores the words of host and path; it learns from the addresses that a rule decides.

Addresses that differ only in their numbers are scored once, so what follows the first
aggregation grows with the kinds of addresses, not with the pages.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairscore.llm.common import stored

LONGEST_WORD = 20


@dataclass(frozen=True)
class Rule:
    """``pattern`` is a host and a path, such as ``example.net/en/``; it fits subdomains too."""
    verdict: str
    pattern: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, start = self.pattern.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for NULL or without ``://``."""
    form = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(text, form, 1), capitals, capitals.lower()), F.regexp_extract(text, form, 2)


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The likeliest words that make up ``name``. An unknown piece is ten times less likely with each letter."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            n = counts.get(name[start:end])
            chance = math.log(n) if n else math.log(10) * (1 - (end - start))
            options.append((best[start][0] + chance - math.log(total), start))
        best.append(max(options))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1]:end])
        end = best[end][1]
    return words[::-1]


def segmented(names: DataFrame, words: DataFrame) -> DataFrame:
    """``name, words``: each distinct ``names.name`` split by the counts in ``words`` (``word, n``).

    Only the counts that a name can use travel to it, at most twenty for each of its letters.
    """
    names = names.distinct()
    pieces = names.select("name", F.explode(F.expr(
        f"array_distinct(flatten(transform(sequence(1, length(name)), i -> transform(sequence(1, least({LONGEST_WORD},"
        " length(name) + 1 - i)), k -> substring(name, i, k)))))")).alias("word"))
    usable = pieces.join(words, "word").groupBy("name").agg(F.map_from_entries(
        F.collect_list(F.struct("word", "n"))).alias("counts"))
    total = (words.agg(F.sum("n")).first()[0] or 0) + 1
    split = F.udf(lambda name, counts: split_name(name, counts or {}, total), "array<string>")
    return names.join(usable, "name", "left").select("name", split("name", "counts").alias("words"))


def judge(pages: DataFrame, rules: list[Rule], url_col: str = "url", text_col: str = "html",
          id_col: str = "page_id") -> DataFrame:
    """``id_col, host, path, rule, verdict, score``, one row per page.

    The longest rule that fits decides (``rule`` is its pattern). Without one, ``verdict`` is ``block``
    if naive Bayes finds the address likelier among blocked ones (``score`` over 0), else ``allow``.
    Until the rules decide addresses of both kinds, there is nothing to learn and the score is 0.
    """
    host, path = host_and_path(F.col(url_col))
    rule, decided = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.pattern)):
        rule = F.when(r.fits(F.col("host"), F.col("path")), r.pattern).otherwise(rule)
        decided = F.when(r.fits(F.col("host"), F.col("path")), r.verdict).otherwise(decided)
    kind = F.regexp_replace(F.lower(F.concat_ws("/", "host", "path")), r"\p{N}+", "0")
    rows = (pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
            .withColumns({"rule": rule, "decided": decided, "kind": kind}))

    kinds = stored(rows.groupBy("kind").agg(F.count_if(F.col("decided") == "block").alias("block"),
                                            F.count_if(F.col("decided") == "allow").alias("allow")), "address-kinds")
    parts = kinds.select("kind", "block", "allow", F.explode(F.split("kind", r"[^\p{L}\p{N}]+")).alias("name")).where("name <> ''")
    words = (pages.select(F.explode(F.split(F.lower(text_col), r"[^\p{L}]+")).alias("word"))
             .where(F.length("word").between(1, LONGEST_WORD)).groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    names = segmented(parts.select("name"), stored(words, "page-words"))
    used = stored(parts.join(names, "name").select("kind", "block", "allow", F.explode("words").alias("word")), "address-words")

    counts = used.groupBy("word").agg(F.sum("block").alias("block"), F.sum("allow").alias("allow"))
    totals = counts.agg(F.sum("block"), F.sum("allow"), F.count(F.lit(1))).first()
    pages_of = kinds.agg(F.sum("block"), F.sum("allow")).first()
    if pages_of[0] and pages_of[1]:
        ratio = (F.log((F.col("block") + 1) / float((totals[0] or 0) + totals[2]))
                 - F.log((F.col("allow") + 1) / float((totals[1] or 0) + totals[2])))
        scores = (used.select("kind", "word").join(counts.select("word", ratio.alias("ratio")), "word")
                  .groupBy("kind").agg((F.sum("ratio") + math.log(pages_of[0] / pages_of[1])).alias("score")))
    else:
        scores = kinds.select("kind", F.lit(0.0).alias("score"))
    learned = F.when(F.col("score") > 0, "block").otherwise("allow")
    return rows.join(scores, "kind", "left").select(
        id_col, "host", "path", "rule", F.coalesce("decided", learned).alias("verdict"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
