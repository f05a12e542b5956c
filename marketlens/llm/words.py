"""Words of a text, and small tools that several operators share.

Texts reach Python as UTF-8 bytes: white space and A-Z are single bytes there, so splitting and
lower-casing bytes gives the same words as doing it on characters, several times faster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A word is a longest run of characters other than white space (space, tab to carriage return).
WORD = r"[^\x20\x09-\x0D]+"


def as_bytes(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column in UTF-8; NULL becomes an empty text."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def lower_words(text: bytes) -> list[bytes]:
    """White-space separated words with A-Z in lower case."""
    return text.lower().split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(words: list[bytes], length: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of `length` words.

    A shorter sequence is one shingle as a whole; no words give an empty set.
    """
    if not words:
        return np.empty(0, np.uint64)
    h = word_hashes(words)
    n = min(length, len(words))
    mixed = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        mixed = (mixed ^ h[k:len(words) - n + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def remainder(key: Column | str, parts: int) -> Column:
    """crc32 of the key's text modulo `parts`; a NULL key counts as an empty text."""
    text = F.coalesce((F.col(key) if isinstance(key, str) else key).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % parts


def schema_with(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    """The table's schema with one more column at the end."""
    return T.StructType([*df.schema.fields, T.StructField(name, kind)])
