"""Removal of long byte strings that occur more than once in a corpus.

A byte is removed if a string of ``length`` bytes that covers it also starts at another
place, in any document, the same one included. Strings never cross documents, occurrences
may overlap, and all are judged on the input. Null texts count as empty; texts shorter
than ``length`` stay whole; copies of a document all lose what they share.

A suffix array of the whole corpus would be many times its size. Only suffixes that can
matter are sorted:

1. Each string has an anchor, its least 32-byte run by hash. Equal strings have equal
   anchors at the same place, so a text falls into pieces whose strings share an anchor.
2. Pieces whose anchor occurs once are done. Of pieces that occur as a whole more than
   once all strings are repeated. This takes hashes only.
3. Different pieces with one anchor may share some strings. Their texts are brought
   together by anchor and sorted from every place where two of them begin to agree, with
   multikey quicksort and blind tries (``suffix_sort``). Neighbours that share ``length``
   bytes or more give the repeated strings.
4. An anchor with very many different pieces is not gathered: its strings are counted by
   hash, spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import _BYTE_VALUES, _STEP, mixed
from .storage import stored
from .suffix_sort import common_prefix, deep_shallow_order

LENGTH = 400
ANCHOR = 32
#: Different pieces of one anchor that a task sorts together.
MOST_PIECES = 2_000
_PLACE = np.uint64(2**32 - 1)


def to_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def anchored_pieces(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """(begin, number of strings, place of the anchor, hash of the anchor) of the pieces of a text."""
    h = _BYTE_VALUES[np.frombuffer(data, np.uint8)]
    run, step = 1, _STEP
    while run < ANCHOR:
        h = h[:-run] * np.uint64(step) + h[run:]
        run, step = 2 * run, step * step % 2**64
    h = mixed(h)
    least = (h & ~_PLACE) | np.arange(len(h), dtype=np.uint64)
    width, window = length - ANCHOR + 1, 1
    while 2 * window <= width:
        least = np.minimum(least[:-window], least[window:])
        window *= 2
    if rest := width - window:
        least = np.minimum(least[:-rest], least[rest:])
    begin = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    anchor = (least[begin] & _PLACE).astype(np.int64)
    return begin, np.diff(np.append(begin, len(least))), anchor, h[anchor].view(np.int64)


def shared_ranges(pieces: list[tuple[bytes, int]], length: int) -> list[list[tuple[int, int]]]:
    """For each piece (text, place of its anchor), the ranges that other pieces or places share."""
    before = [text[:anchor][::-1] for text, anchor in pieces]
    order = deep_shallow_order(before)
    shared = [common_prefix(before[a], before[b]) for a, b in zip(order, order[1:])]
    starts: list[set[int]] = [set() for _ in pieces]
    for places, common in ((order, shared), (order[::-1], shared[::-1])):
        open_: list[int] = []  # how many bytes before the anchor earlier pieces share with this one, rising
        for i, n in zip(places[1:], common):
            while open_ and open_[-1] >= n:
                open_.pop()
            open_.append(n)
            starts[i].update(open_)
    suffixes = [(i, pieces[i][1] - n) for i, found in enumerate(starts) for n in found if len(pieces[i][0]) - pieces[i][1] + n >= length]
    texts = [pieces[i][0][at:] for i, at in suffixes]
    order = deep_shallow_order(texts)
    out: list[list[tuple[int, int]]] = [[] for _ in pieces]
    for a, b in zip(order, order[1:]):
        n = common_prefix(texts[a], texts[b])
        if n >= length:
            for i, at in (suffixes[a], suffixes[b]):
                out[i].append((at, at + n))
    return out


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal runs covered by the spans."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if out and begin <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((begin, end))
    return out


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, begin, end): byte ranges, overlapping ones too, that repeated strings cover in (doc_id, text)."""
    key = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                data = to_bytes(text)
                if len(data) >= length:
                    begin, n, anchor, h = anchored_pieces(data, length)
                    whole = [xxhash.xxh3_64_intdigest(data[a : a + m + length - 1]) for a, m in zip(begin.tolist(), n.tolist())]
                    found.append((np.full(len(begin), doc_id), begin, n, anchor - begin, h, np.array(whole, np.uint64).view(np.int64)))
            if found:
                columns = ["doc_id", "begin", "n", "place", "anchor", "whole"]
                yield pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*found)))))

    pieces = stored(docs.select("doc_id", "text").mapInPandas(
        cut, f"{key}, begin long, n int, place int, anchor long, whole long"), "pieces")
    anchors = pieces.groupBy("anchor").agg(F.count("*").alias("c"), (F.min("whole") != F.max("whole")).alias("mixed"))
    repeated = stored(pieces.join(anchors.where("c > 1").drop("c"), "anchor"), "repeated-pieces")

    kinds = repeated.groupBy("anchor", "whole").agg(
        F.count("*").alias("c"), F.first("mixed").alias("mixed"), F.min(F.struct("doc_id", "begin", "n", "place")).alias("one"))
    kinds = stored(kinds, "piece-kinds")
    end = (F.col("begin") + F.col("n") + (length - 1)).alias("end")
    whole = repeated.join(kinds.where("c > 1").select("anchor", "whole"), ["anchor", "whole"], "left_semi").select("doc_id", "begin", end)

    unlike = kinds.where("mixed").select("anchor", "one.*", (F.col("c") == 1).alias("open"))
    many = unlike.groupBy("anchor").agg((F.count("*") > MOST_PIECES).alias("many"))
    wanted = unlike.join(many, "anchor").groupBy("doc_id").agg(
        F.collect_list(F.struct("begin", "n", "place", "anchor", "open", "many")).alias("pieces"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch["doc_id"], batch["text"], batch["pieces"]):
                data = to_bytes(text)
                for x in found:
                    rows.append((doc_id, x["begin"], x["place"], x["anchor"], x["open"], x["many"],
                                 data[x["begin"] : x["begin"] + x["n"] + length - 1]))
            yield pd.DataFrame(rows, columns=["doc_id", "begin", "place", "anchor", "open", "many", "piece"])

    texts = stored(wanted.join(docs.select("doc_id", "text"), "doc_id").mapInPandas(
        read, f"{key}, begin long, place int, anchor long, open boolean, many boolean, piece binary"), "piece-texts")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for group in batch["pieces"]:
                ranges = shared_ranges([(x["piece"], x["place"]) for x in group], length)
                rows += [(x["doc_id"], x["begin"] + a, x["begin"] + b) for x, found in zip(group, ranges) if x["open"] for a, b in merged(found)]
            yield pd.DataFrame(rows, columns=["doc_id", "begin", "end"])

    groups = texts.where("not many").groupBy("anchor").agg(
        F.collect_list(F.struct("doc_id", "begin", "place", "open", "piece")).alias("pieces"))
    partly = groups.select("pieces").mapInPandas(compare, f"{key}, begin long, end long")

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for x in batch.itertuples():
                n = len(x.piece) - length + 1
                hashes = [xxhash.xxh3_64_intdigest(x.piece[i : i + length]) for i in range(n)]
                yield pd.DataFrame({"doc_id": x.doc_id, "begin": x.begin + np.arange(n), "anchor": x.anchor, "open": x.open,
                                    "string": np.array(hashes, np.uint64).view(np.int64)})

    single = texts.where("many").mapInPandas(strings, f"{key}, begin long, anchor long, open boolean, string long")
    again = single.groupBy("anchor", "string").agg(F.count("*").alias("c")).where("c > 1")
    counted = single.where("open").join(again, ["anchor", "string"], "left_semi").select(
        "doc_id", "begin", (F.col("begin") + length).alias("end"))
    return whole.unionByName(partly).unionByName(counted)


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """For every row of (doc_id, text): n_bytes, the removed ``spans`` and the ``kept`` bytes."""
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch["doc_id"], batch["text"], batch["spans"]):
                data = to_bytes(text)
                cut = merged([] if found is None else [(x["begin"], x["end"]) for x in found])
                edges = [0, *(x for span in cut for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((doc_id, len(data), [list(x) for x in cut], kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "spans", "kept"])

    key = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
    return docs.select("doc_id", "text").join(spans, "doc_id", "left").mapInPandas(
        remove, f"{key}, n_bytes long, spans array<array<long>>, kept binary")
