"""Benchmark items that stand inside documents, however long the documents are.

An item is found in a document that has at least ``threshold`` of its distinct shingles
(runs of words, lower case, split at white space). An item with fewer words than a
shingle is one shingle, looked for as a run of words. Items without words are never
found; null and empty documents hold none. Repeated items and documents are each reported.

Items are grouped by size. For each a MinHash sketch holds its smallest shingle hashes,
enough for its size class that a containing document must have more than half of them:
of an item's n shingles it lacks at most n - ceil(threshold * n), so this many may be
missing from the sketch and no more. Documents that pass are compared shingle by shingle.

The documents are read once for each block of items. A block has a bounded size and is
the only thing sent to all tasks.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import blocks, shingle_hashes

WORDS = 5
THRESHOLD = 0.8
BLOCK_CHARS = 32_000_000
_SEPARATORS = str.maketrans(dict.fromkeys("\t\n\v\f\r", " "))
_FILTER_BITS = 20


def words_of(text: str | None) -> list[str]:
    return [x for x in (text or "").lower().translate(_SEPARATORS).split(" ") if x]


def shingles(text: str | None, words: int) -> set[str]:
    tokens = words_of(text)
    return {" ".join(tokens[i : i + words]) for i in range(len(tokens) - words + 1)}


class ItemIndex:
    """Sketches of a block of items, with their shingles to verify."""

    def __init__(self, items: list[tuple], words: int, threshold: float) -> None:
        self.items, self.sizes = [], defaultdict(lambda: ([], []))  # by shingle length: hashes, items
        self.needed = []
        for item_id, text in items:
            length = min(words, len(words_of(text)))
            if not length:
                continue
            exact = shingles(text, length)
            hashes = np.unique(next(shingle_hashes([text.lower().encode("utf-8", "surrogatepass")], length)))
            largest = 2 ** len(exact).bit_length()  # of the size class
            sketch = hashes[: 2 * (largest - math.ceil(threshold * largest)) + 1]
            missing = len(exact) - math.ceil(threshold * len(exact) - 1e-9)
            for h in sketch.tolist():
                self.sizes[length][0].append(h)
                self.sizes[length][1].append(len(self.items))
            self.needed.append(max(1, len(sketch) - missing))
            self.items.append((item_id, length, exact))
        self.threshold = threshold
        for length, (hashes, owners) in list(self.sizes.items()):
            order = np.argsort(np.array(hashes, np.uint64), kind="stable")
            hashes, owners = np.array(hashes, np.uint64)[order], np.array(owners)[order]
            known = np.zeros(2**_FILTER_BITS, bool)
            known[hashes >> np.uint64(64 - _FILTER_BITS)] = True
            self.sizes[length] = hashes, owners, known
        self.sizes = dict(self.sizes)

    def candidates(self, hashes: np.ndarray, length: int) -> list[int]:
        """Items of which enough of the sketch is among the document's shingle hashes."""
        keys, owners, known = self.sizes[length]
        hashes = np.unique(hashes[known[hashes >> np.uint64(64 - _FILTER_BITS)]])
        begin, end = np.searchsorted(keys, hashes, "left"), np.searchsorted(keys, hashes, "right")
        hits = np.concatenate([owners[a:b] for a, b in zip(begin, end) if a < b] or [np.zeros(0, int)])
        found, count = np.unique(hits, return_counts=True)
        return [i for i, n in zip(found.tolist(), count.tolist()) if n >= self.needed[i]]

    def search(self, texts: list[str | None]) -> Iterator[tuple[int, object, float]]:
        """(position of the text, item id, share of the item's shingles that the text has)"""
        texts = [(x or "").lower() for x in texts]
        for first, run in blocks(texts):
            for length in self.sizes:
                for i, hashes in enumerate(shingle_hashes(run, length), first):
                    if found := self.candidates(hashes, length):
                        own = shingles(texts[i], length)
                        for item_id, _, exact in map(self.items.__getitem__, found):
                            share = len(exact & own) / len(exact)
                            if share >= self.threshold - 1e-9:
                                yield i, item_id, share


def find_items(docs: DataFrame, items: DataFrame, words: int = WORDS, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, item_id, containment) for every item of (item_id, text) inside a document of (doc_id, text)."""
    items = items.select("item_id", "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = 1 + size // BLOCK_CHARS
    schema = docs.select("doc_id").schema.simpleString()[7:-1].replace(":", " ")
    schema += f", item_id {items.schema['item_id'].dataType.simpleString()}, containment double"

    def found_in(block: list[tuple]) -> DataFrame:
        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index = ItemIndex(block, words, threshold)
            for batch in batches:
                ids = batch["doc_id"].tolist()
                rows = [(ids[i], item, share) for i, item, share in index.search(batch["text"].tolist())]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "containment"])

        return docs.select("doc_id", "text").mapInPandas(search, schema)

    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(count))
    return reduce(DataFrame.unionByName, (
        found_in([tuple(x) for x in items.where(part == i).collect()]) for i in range(count)))
