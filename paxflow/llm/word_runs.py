"""Runs of repeated word sequences inside a text, such as a phrase said ten times in a row.

A run is a stretch of words in which words ``period`` places apart are the same. It is
as long as it can be, ``period`` is the smallest that fits, and it holds the phrase at
least ``REPEATS`` times and ``LEAST_WORDS`` words.

The text is read once, word by word. Each earlier occurrence of a word, some places
back (its lag), makes the match at that lag one word longer. A match that the next word
doesn't lengthen has ended: it is a run if it is long enough, and is forgotten otherwise.

Only occurrences that a run can go through are followed, so that frequent words cost no
more than rare ones. In a run, words together with the ``period`` words before them or
more occur again only at multiples of the period. So for lags from 2^k to 2^(k+1) - 1,
a word counts as occurring again only if the 2^(k+1) words that end there do, and only
the nearest of these occurrences is followed.

Null, empty and blank texts have no runs and collapse to the empty text. Repeated rows
give repeated results, and an empty table gives an empty one. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import blocks, mixed, word_hashes

#: Times that a run holds its phrase, at least. Below 3, a nearer occurrence could hide a run.
REPEATS = 4
LEAST_WORDS = 6
_BLOCK_BYTES = 500_000
_NEXT = np.uint64(0x9E3779B97F4A7C15)

SCHEMA = "doc_id long, starts array<long>, lengths array<long>, periods array<long>, collapsed string"


def earlier_occurrences(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words that occur earlier in the same text, and how many words earlier, in the order of the words.

    ``words`` holds the hashed words of several texts, which begin at ``first``.
    """
    text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    codes = mixed(words + text * _NEXT)  # a code stands for a word and those before it, within its text
    repeated = np.ones(len(words), bool)
    found, lags, width = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 1
    while repeated.any():
        at = np.flatnonzero(repeated[width:] & repeated[:-width]) + width
        longer = mixed(codes[at - width] * _NEXT + codes[at])
        order = np.argsort(longer, kind="stable")
        ordered = at[order]
        same = longer[order][1:] == longer[order][:-1]
        lag = np.diff(ordered)
        follow = same & (lag >= width) & (lag < 2 * width)
        found.append(ordered[1:][follow])
        lags.append(lag[follow])
        repeated[:] = False
        repeated[ordered[1:][same]] = repeated[ordered[:-1][same]] = True
        codes[at] = longer
        width *= 2
    found, lags = np.concatenate(found), np.concatenate(lags)
    order = np.argsort(found, kind="stable")
    return found[order], lags[order]


def find_runs(words: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and period. Words are numbered through all texts."""
    runs, active, longer, now = [], {}, {}, -1

    def end(lag: int, matches: int, last: int) -> None:
        width = 1 << lag.bit_length()
        length = matches + width - 1 + lag
        if length >= max(LEAST_WORDS, REPEATS * lag):
            runs.append((last - length + 1, length, lag))

    found, lags = earlier_occurrences(words, first)
    for word, lag in zip([*found.tolist(), len(words) + 1], [*lags.tolist(), 0]):
        if word != now:
            for ended in active.keys() - longer.keys():
                end(ended, active[ended], now - 1)
            active, longer = longer, {}
            if word != now + 1:
                for ended, matches in active.items():
                    end(ended, matches, now)
                active = {}
            now = word
        longer[lag] = active.get(lag, 0) + 1
    return sorted(runs)


def collapse(texts: list[str | None]) -> Iterator[tuple[list[int], list[int], list[int], str]]:
    """For each text its runs' starts, lengths and periods, and its words without their repetitions."""
    for _, block in blocks(texts, _BLOCK_BYTES):
        words, first = word_hashes(block)
        runs = find_runs(words, first)
        of_text = np.searchsorted(first, [start for start, _, _ in runs], "right") - 1
        by_text: dict[int, list] = {}
        for text, (start, length, period) in zip(of_text.tolist(), runs):
            by_text.setdefault(text, []).append((start - int(first[text]), length, period))
        for i, data in enumerate(block):
            own, kept = by_text.get(i, []), data.split()
            if own:
                keep = np.ones(len(kept), bool)
                for start, length, period in own:
                    keep[start + period : start + length] = False
                kept = [kept[j] for j in np.flatnonzero(keep).tolist()]
            starts, lengths, periods = ([run[k] for run in own] for k in range(3))
            yield starts, lengths, periods, b" ".join(kept).decode("utf-8", "surrogatepass")


def without_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) for every document of (doc_id, text).

    ``runs`` lists (start, length, period) in words, by start and period. ``collapsed``
    holds the text's words, joined by one space, with every run's phrase said once.
    """

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = pd.DataFrame(collapse(batch["text"].tolist()), columns=["starts", "lengths", "periods", "collapsed"])
            rows.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield rows

    runs = F.arrays_zip(F.col("starts").alias("start"), F.col("lengths").alias("length"), F.col("periods").alias("period"))
    return docs.select("doc_id", "text").mapInPandas(found, SCHEMA).select("doc_id", runs.alias("runs"), "collapsed")
