"""Word splitting and text normalisation.

A word is a maximal run of characters other than space, tab, CR and LF,
compared exactly: case, punctuation and Unicode form all matter.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters that separate words: space, tab, carriage return, line feed.
WORD_PATTERN = "[^ \t\r\n]+"
# Text of these characters only (Latin, kana, common Han, Hangul syllables) is in NFC as it stands.
COMPOSED_PATTERN = "^[\\x{0}-\\x{2FF}\\x{3041}-\\x{3096}\\x{30A1}-\\x{30FA}\\x{4E00}-\\x{9FFF}\\x{AC00}-\\x{D7A3}]*+\\z"
# Literal text placed between the two sentences of a pair.
PAIR_SEPARATOR = "[SEP]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text: Column | str) -> Column:
    """Array of the words of ``text`` in order; NULL for NULL text."""
    return F.regexp_extract_all(_col(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Number of words, repeats included; NULL for NULL text."""
    return F.size(words(text))


def bigrams(word_array: Column) -> Column:
    """Consecutive word pairs joined by one space.

    Words never contain a space, so the joined form identifies the pair.
    """
    n = F.greatest(F.size(word_array) - 1, F.lit(0))
    return F.zip_with(F.slice(word_array, 1, n), F.slice(word_array, 2, n),
                      lambda a, b: F.concat(a, F.lit(" "), b))


def join_pair_text_col(s1: Column | str, s2: Column | str, sep: str = PAIR_SEPARATOR) -> Column:
    """``s1 + sep + s2`` with nothing trimmed; the separator is literal text."""
    return F.concat(_col(s1), F.lit(sep), _col(s2))


def _nfc_batch(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: unicodedata.normalize("NFC", t) if isinstance(t, str) else t)


# NFC is deterministic, but marked otherwise so the optimizer neither copies
# the call into a pushed-down filter (such as the IS NOT NULL inferred from
# a join on a normalised key) nor collapses it into several projections:
# each text then crosses to Python once.
_nfc = F.pandas_udf(_nfc_batch, T.StringType()).asNondeterministic()


def normalized_text(text: Column | str) -> Column:
    """NFC composition, tabs/CR/LF to spaces, space runs collapsed, ends trimmed.

    Only the composition step leaves the JVM (Spark has no Unicode
    normaliser); it runs as an Arrow-batched pandas UDF, which gets only
    texts that it may change. The other steps
    are built-in string functions. NULL stays NULL.
    """
    composed = F.coalesce(_nfc(F.when(~_col(text).rlike(COMPOSED_PATTERN), _col(text))), _col(text))
    spaced = F.regexp_replace(composed, F.lit("[\t\r\n]"), F.lit(" "))
    collapsed = F.regexp_replace(spaced, F.lit(" {2,}"), F.lit(" "))
    return F.btrim(collapsed, F.lit(" "))
