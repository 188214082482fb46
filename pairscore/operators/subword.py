"""Subword token ids from a ``tokenizers`` file, in Arrow batches.

The vocabulary-table route (``operators.tokens``) maps whole words with a
join. A trained subword tokenizer instead needs its own algorithm, so it runs
in an iterator pandas UDF: each task loads the tokenizer file once (from a
shared file system or shipped with ``SparkContext.addFile``) and encodes
whole Arrow batches with ``encode_batch``. The special tokens are
registered first, so the literal separator between two sentences stays one
id instead of being split into pieces.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPECIAL = ("[CLS]", "[SEP]", "[PAD]")


def _load(tokenizer_path: str, special: Sequence[str]):
    from tokenizers import Tokenizer
    tok = Tokenizer.from_file(tokenizer_path)
    tok.add_special_tokens(list(special))
    return tok


def special_token_ids(tokenizer_path: str, special: Sequence[str] = SPECIAL) -> dict[str, int]:
    """Ids the tokenizer gives the special tokens once they are registered."""
    tok = _load(tokenizer_path, special)
    return {t: tok.token_to_id(t) for t in special}


def subword_ids(text: Column | str, tokenizer_path: str, special: Sequence[str] = SPECIAL) -> Column:
    """Subword ids of ``text`` (NULL stays NULL); no special tokens are added around it."""
    special = tuple(special)

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        from tokenizers import Tokenizer
        tok = Tokenizer.from_file(tokenizer_path)
        tok.add_special_tokens(list(special))
        for texts in batches:
            values = texts.tolist()
            present = [i for i, t in enumerate(values) if isinstance(t, str)]
            encs = tok.encode_batch([values[i] for i in present], add_special_tokens=False)
            out: list = [None] * len(values)
            for i, e in zip(present, encs):
                out[i] = e.ids
            yield pd.Series(out, index=texts.index, dtype=object)

    col = F.col(text) if isinstance(text, str) else text
    return encode(col)
