"""Bottom-k sketches of documents: small, mergeable, and comparable without the texts.

A fingerprint holds the k smallest distinct hashes of a text's word shingles, 48 bits
each, as base64 text. From two fingerprints follow estimates of resemblance (shared
share of all shingles) and containment; from one, the number of distinct shingles. The
fingerprint of a text cut into parts follows from the fingerprints of the parts.

Null and empty texts, and texts without words, have the empty fingerprint: it
resembles another empty one fully and any other not at all. Repeated rows and repeated
shingles change nothing.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import blocks, shingle_hashes

SIZE = 128
WORDS = 5
_BITS = 48


def encode(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def decode(fingerprint: str | None) -> np.ndarray:
    data = np.frombuffer(base64.b64decode(fingerprint or ""), np.uint8).reshape(-1, 6)
    return np.pad(data, ((0, 0), (2, 0))).reshape(-1).view(">u8").astype(np.uint64)


def smallest(hashes: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The ``size`` smallest distinct values in order."""
    if len(hashes) > 8 * size:  # most texts repeat few shingles: a part of the values mostly holds enough
        part = np.unique(np.partition(hashes, 2 * size)[: 2 * size])
        if len(part) >= size:
            return part[:size]
    return np.unique(hashes)[:size]


def sketch_texts(texts: list[str | None], size: int = SIZE, words: int = WORDS) -> list[str]:
    out = []
    for _, run in blocks(texts):
        out += [encode(smallest(h >> np.uint64(64 - _BITS), size)) for h in shingle_hashes(run, words)]
    return out


def fingerprint(text, size: int = SIZE, words: int = WORDS):
    """Column: the fingerprint of a text column."""

    @F.pandas_udf("string")
    def sketch(texts: pd.Series) -> pd.Series:
        return pd.Series(sketch_texts(texts.tolist(), size, words))

    return sketch(text)


def union(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> np.ndarray:
    return np.union1d(a, b)[:size]


def resemblance_of(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated |A and B| / |A or B|; exact while the union fits the fingerprint."""
    both = union(a, b, size)
    if not len(both):
        return 1.0
    return float(np.isin(both, np.intersect1d(a, b, assume_unique=True), assume_unique=True).mean())


def distinct_of(a: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of distinct shingles; exact while they fit the fingerprint."""
    return float(len(a)) if len(a) < size else (size - 1) / ((float(a[size - 1]) + 1) / 2**_BITS)


def containment_of(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of A's shingles that B has too; an empty A is contained in anything."""
    if not len(a):
        return 1.0
    shared = resemblance_of(a, b, size) * distinct_of(union(a, b, size), size)
    return min(1.0, shared / distinct_of(a, size))


def _compared(measure):
    def column(a, b, size: int = SIZE):
        @F.pandas_udf("double")
        def compare(x: pd.Series, y: pd.Series) -> pd.Series:
            return pd.Series([measure(decode(p), decode(q), size) for p, q in zip(x, y)], dtype="float64")

        return compare(a, b)

    return column


resemblance = _compared(resemblance_of)
containment = _compared(containment_of)


def distinct_shingles(fingerprints, size: int = SIZE):
    """Column: the estimated number of distinct shingles behind a fingerprint."""

    @F.pandas_udf("double")
    def count(x: pd.Series) -> pd.Series:
        return pd.Series([distinct_of(decode(p), size) for p in x], dtype="float64")

    return count(fingerprints)


def merge(parts: DataFrame, key: str, column: str = "fingerprint", size: int = SIZE) -> DataFrame:
    """One fingerprint for each key from those of its parts.

    Tasks merge what they hold before the shuffle, so a key's group has at most one row
    for each task, however many parts the key has.
    """
    schema = parts.select(key, F.col(column).cast("string")).schema

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict = {}
        for batch in batches:
            for k, value in zip(batch[key], batch[column]):
                held[k] = union(held.get(k, np.zeros(0, np.uint64)), decode(value), size)
        yield pd.DataFrame({key: list(held), column: [encode(x) for x in held.values()]}, dtype=object)

    partial = parts.select(key, column).mapInPandas(merged, schema)
    return partial.groupBy(key).applyInPandas(lambda group: next(merged(iter([group]))), schema)
