"""Byte-pair encoding and decoding through a table of distinct words.

Merges never cross white space, so a text's ids are its words' ids in order. Each
Arrow batch of documents is split into words, the table of its distinct words is
encoded once, and the ids are joined back by position. Decoding looks up each id's
piece in the vocabulary, a table of fixed size.

The table of distinct words stays within a task: a corpus-wide one would need every
word occurrence to cross the network twice, several times the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pairscore.llm.common import by_slices, shared_with_texts, text_bytes

#: A word table is started anew beyond so many words, which bounds a worker's memory.
TABLE_WORDS = 150_000


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The JSON text of a ``tokenizers`` file on the driver's disk or on any store that Spark reads."""
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as file:
        return file.read()


@cache
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if tokenizer.decoder is not None:
        raise ValueError("decoding by pieces needs a tokenizer without a decoder, which joins them by spaces")
    return tokenizer


@cache
def vocabulary(definition: str) -> pa.Array:
    """The piece of each id."""
    tokenizer = _tokenizer(definition)
    pieces = {i: piece for piece, i in tokenizer.get_vocab(with_added_tokens=True).items()}
    return pa.array([pieces.get(i) for i in range(max(pieces, default=-1) + 1)], pa.string())


def _joined(pieces: pa.Array, lists: pa.ListArray) -> pa.Array:
    """The pieces of each list of ids, joined by spaces."""
    offsets = lists.offsets.to_numpy()
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets - offsets[0], pa.int32()),
                                                   pc.take(pieces, lists.flatten())), " ")


@cache
class WordTable:
    """The ids of each distinct word met so far. A worker keeps its table from task to task."""

    def __init__(self, definition: str):
        self.tokenizer, self.ids = _tokenizer(definition), {}

    def of(self, words: list[bytes]) -> pa.Array:
        """A list of ids for each of the words, which are distinct."""
        if len(self.ids) > TABLE_WORDS:
            self.ids = {}
        new = [w for w in words if w not in self.ids]
        encoded = self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in new], add_special_tokens=False)
        self.ids.update(zip(new, (tuple(e.ids) for e in encoded)))
        return pa.array([self.ids[w] for w in words], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.Array:
        split = [t.split() for t in texts.to_pylist()]
        words = pa.array(chain.from_iterable(split), pa.binary()).dictionary_encode()
        ids = self.of(words.dictionary.to_pylist()).take(words.indices)
        ends = np.concatenate([[0], np.cumsum([len(w) for w in split], dtype=np.int64)])
        return pa.ListArray.from_arrays(pa.array(ids.offsets.to_numpy()[ends], pa.int32()), ids.values)


def token_ids(spark: SparkSession, text: Column | str, definition: str) -> Column:
    """The text's token ids, an array of ints; empty for NULL and for text without a word."""
    shared = shared_with_texts(spark, definition)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = WordTable(shared.value)
        for texts in batches:
            yield by_slices(texts, table.encode)
    # Inlined into several expressions, the call would run once for each of them.
    return encode.asNondeterministic()(text_bytes(text))


def decoded_text(spark: SparkSession, ids: Column | str, definition: str) -> Column:
    """The text of an array of token ids: their pieces, special ones too, joined by spaces.

    Ids outside the vocabulary have no piece and are left out; NULL gives an empty text.
    """
    shared = shared_with_texts(spark, definition)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield by_slices(lists, lambda part: _joined(vocabulary(shared.value), part))
    column = F.col(ids) if isinstance(ids, str) else ids
    known = F.filter(F.coalesce(column, F.array().cast("array<int>")),
                     lambda i: (i >= 0) & (i < len(vocabulary(definition))))
    return decode(known)


def round_trip(spark: SparkSession, text: Column | str, definition: str) -> Column:
    """``struct<ids array<int>, text string>``: the text's token ids and what they decode to, in one pass."""
    shared = shared_with_texts(spark, definition)

    @F.arrow_udf("struct<ids: array<int>, text: string>")
    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table, pieces = WordTable(shared.value), vocabulary(shared.value)

        def both(texts: pa.Array) -> pa.Array:
            ids = table.encode(texts)
            return pa.StructArray.from_arrays([ids, _joined(pieces, ids)], ["ids", "text"])
        for texts in batches:
            yield by_slices(texts, both)
    return there_and_back.asNondeterministic()(text_bytes(text))
