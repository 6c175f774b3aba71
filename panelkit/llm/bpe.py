"""Byte-level BPE encoding for Spark tasks, one document at a time in bounded memory.

Token ids are those that the ``tokenizers`` library gives for its file. The
merging itself is left to ``tiktoken``, loaded with the same vocabulary, which
takes a fifth of the time. Texts that hold a special token go to the former, and
so do those with very long white space, which the latter cannot split.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Documents turned into Python objects at once.
ROWS_AT_ONCE = 256
#: Bytes of token ids that are gathered before they are handed back to Spark.
BYTES_AT_ONCE = 8 << 20

#: How byte-level vocabularies write each byte: printable ones as themselves, the others from U+0100 on.
SHOWN_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
#: The split of a text into words before merging, as this kind of vocabulary defines it.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space this long is left to the slower library.
LONG_SPACE = 10_000
LONG_SPACES = re.compile(rf"\s{{{LONG_SPACE}}}")


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    hidden = (b for b in range(256) if b not in SHOWN_BYTES)
    return {chr(b): b for b in SHOWN_BYTES} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.specials = [t.content for t in self.library.get_added_tokens_decoder().values()]
        byte_of = byte_alphabet()
        ranks = {
            bytes(map(byte_of.__getitem__, piece)): i
            for piece, i in self.library.get_vocab(with_added_tokens=False).items()
            if piece not in self.specials
        }
        self.ordinary = tiktoken.Encoding(
            "from_file", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``; none for a missing text."""
        if not text:
            return b""
        if any(special in text for special in self.specials) or (len(text) >= LONG_SPACE and LONG_SPACES.search(text)):
            return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()
        return array("I", self.ordinary(text)).tobytes()


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """The encoder of a file, loaded once per Python process."""
    return ByteBpe(path)


def encoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[tuple[object, bytes]]:
    """(id, token ids) of each row of two columns, id and text."""
    encode = byte_bpe(path).encode
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            for key, text in zip(part.column(0), part.column(1).to_pylist(), strict=True):
                yield key.as_py(), encode(text)


def id_field(docs: DataFrame, id_col: str) -> T.StructField:
    return T.StructField("doc_id", docs.schema[id_col].dataType)


def gathered(rows: Iterator[tuple], schema: pa.Schema, size_of: Callable[[tuple], int]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of about ``BYTES_AT_ONCE``, whatever the size of a row."""
    kept, size = [], 0
    for row in rows:
        kept.append(row)
        size += size_of(row) + 64
        if size >= BYTES_AT_ONCE:
            yield as_batch(kept, schema)
            kept, size = [], 0
    if kept:
        yield as_batch(kept, schema)


def as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
