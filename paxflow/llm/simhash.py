"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint bit is 1 if more than half of the text's shingle hashes have it set. Texts
with fewer words than a shingle have one shingle, the whole word sequence; texts without
words (null and empty ones too) have fingerprint zero and link like any other. Two
fingerprints link if at most ``max_bits`` bits differ, and documents belong together if
a chain of links joins them.

The search runs over distinct fingerprints, so copies cost nothing. Of ``max_bits + 1``
blocks of bits one must be equal in both, and of as many parts of the remaining bits
again one, so fingerprints meet in buckets that share both. Each bucket is searched with
a Gray-order index (``links_within``), which gives a spanning set of links, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .storage import stored

SEED = 42
FAN_OUT = 16
_LOWER = bytes(range(256)).lower()
_SPACES = b"\t\n\v\f\r"
_TO_SPACE = bytes.maketrans(_SPACES, b" " * len(_SPACES))


def simhash(text: str | None, words: int) -> int:
    """The fingerprint as a signed 64-bit number."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).translate(_TO_SPACE)
    tokens = [x for x in data.split(b" ") if x]
    if not tokens:
        return 0
    if len(tokens) <= words:
        shingles = [b" ".join(tokens)]
    else:
        shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words))))
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(x, SEED) for x in shingles]), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 50_000):
        ones += np.unpackbits(hashes[first : first + 50_000], axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def with_simhash(docs: DataFrame, words: int, text: str = "text", column: str = "simhash") -> DataFrame:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(x, words) for x in texts], dtype="int64")

    return docs.withColumn(column, fingerprints(text))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray sequence, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def links_within(codes: np.ndarray, max_bits: int) -> np.ndarray:
    """Links that join the distinct ``codes`` (uint64) exactly as all pairs at ``max_bits`` or fewer would.

    The codes are sorted by Gray rank and grouped ``FAN_OUT`` at a time, level by level. A
    node holds the bits on which all codes below it agree and that no node above it holds,
    with their pattern. A search adds up a code's differences from these patterns on the
    way down and leaves a node, with all codes below it, once they exceed ``max_bits``.
    A link is only reported if it joins two sets that were still apart.
    """
    codes = codes[np.argsort(gray_rank(codes), kind="stable")]
    levels = [(np.full(len(codes), 2**64 - 1, np.uint64), codes)]  # agreed bits and their pattern
    while len(levels[-1][0]) > 1:
        mask, pattern = levels[-1]
        starts = np.arange(0, len(mask), FAN_OUT)
        some, every = np.bitwise_or.reduceat(pattern, starts), np.bitwise_and.reduceat(pattern, starts)
        levels.append((np.bitwise_and.reduceat(mask, starts) & ~(some ^ every), every))
    root = np.arange(len(codes))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    step = 256
    for first in range(0, len(codes), step):
        asked = codes[first : first + step]
        query, node = np.arange(len(asked)), np.zeros(len(asked), np.int64)
        apart, above = np.zeros(len(asked), np.int64), np.zeros(len(asked), np.uint64)
        for depth in range(len(levels) - 1, -1, -1):
            mask, pattern = levels[depth]
            apart = apart + np.bitwise_count((asked[query] ^ pattern[node]) & mask[node] & ~above)
            near = apart <= max_bits
            query, node, apart = query[near], node[near], apart[near]
            above = mask[node]
            if depth:
                width = np.minimum(FAN_OUT, len(levels[depth - 1][0]) - node * FAN_OUT)
                spread = np.repeat(np.arange(len(node)), width)
                child = np.arange(len(spread)) - np.repeat(np.cumsum(width) - width, width)
                query, apart, above, node = query[spread], apart[spread], above[spread], node[spread] * FAN_OUT + child
        later = node > query + first
        a, b = query[later] + first, node[later]
        while len(a):
            while (up := root[root]).tobytes() != root.tobytes():
                root[:] = up
            open_ = root[a] != root[b]
            a, b = a[open_], b[open_]
            if len(a):
                _, one = np.unique(np.maximum(root[a], root[b]), return_index=True)  # one new link for each set at a time
                for i in one.tolist():
                    x, y = find(a[i]), find(b[i])
                    if x != y:
                        root[max(x, y)] = min(x, y)
                        links.append((a[i], b[i]))
    return codes[np.array(links, np.int64).reshape(-1, 2)]


def _parts(bits: list[int], count: int) -> list[list[int]]:
    edges = [round(i * len(bits) / count) for i in range(count + 1)]
    return [bits[a:b] for a, b in zip(edges, edges[1:])]


def bucket_masks(max_bits: int) -> list[int]:
    """Bit masks such that codes at most ``max_bits`` apart are equal under at least one."""
    masks = []
    for block in _parts(list(range(64)), max_bits + 1):
        rest = [x for x in range(64) if x not in block]
        masks += [sum(1 << x for x in block + part) for part in _parts(rest, max_bits + 1)]
    return masks


def fingerprint_links(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints (one long column ``simhash``)."""
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    keys = F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("simhash").bitwiseAND(F.lit(signed(m)).cast("long")).alias("bits"))
        for i, m in enumerate(bucket_masks(max_bits))])
    buckets = (codes.select("simhash", F.explode(keys).alias("bucket"))
               .groupBy("bucket").agg(F.collect_list("simhash").alias("codes")).where("size(codes) > 1"))

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [links_within(np.asarray(x, np.int64).view(np.uint64), max_bits) for x in batch["codes"]]
            yield pd.DataFrame(np.concatenate(found).view(np.int64), columns=["a", "b"])

    return buckets.select("codes").mapInPandas(linked, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int, max_bits: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, simhash, component_id) for every row; component_id is the smallest key reachable by links."""
    docs = stored(with_simhash(docs.select(key, text), words, text).select(key, "simhash"), "simhash")
    distinct = stored(docs.groupBy("simhash").agg(F.min(key).alias("least")), "simhash-distinct")
    linked = connected_components(fingerprint_links(distinct.select("simhash"), max_bits))
    rooted = distinct.join(linked.withColumnRenamed("node", "simhash"), "simhash", "left")
    rooted = rooted.select("simhash", "least", F.coalesce("root", "simhash").alias("root"))
    classes = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    return docs.join(classes.select("simhash", "component_id"), "simhash").select(key, "simhash", "component_id")
