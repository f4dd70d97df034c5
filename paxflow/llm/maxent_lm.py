"""A hashed maximum-entropy language model and the log probability it gives whole texts.

The model predicts a word in three steps: a softmax over 64 classes, a softmax over the 64
groups of that class, and the word's share of its group. A word's class comes from its last
two bytes, so that unseen words have one too; its group comes from its hash. The features of
both softmaxes are the previous word (n-gram), the word before that (skip), both together,
and the classes of the two. Every word is a target and a context, however rare it is.
Features are hashed into a weight table of fixed size: 2 x 2**BITS rows of 64 numbers, 8 MB.

Training is gradient ascent. Tasks compare how often each feature met each outcome with how
often the model expects it to; the differences are added up over all tasks, and every weight
moves by the logarithm of the ratio, damped for rare features. While all weights are zero, the
expected counts follow from the observed ones, so the first update takes in all texts at the
price of counting. Each further update computes the softmax for all texts.

Word counts are kept for all words, as a table whose number of rows grows with the corpus.
The most frequent words are also known to every task, so they don't meet in one.

Words are runs of bytes other than white space, with A-Z in lower case, and every text
ends with an end token. Null and empty texts consist of the end token. Repeated texts
count as often as they occur. Without training texts all words are equally likely. Words are told
apart by 58 bits of a hash and their class.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import blocks, mixed, word_hashes
from .storage import stored

CLASS_BITS = 6
CLASSES = 1 << CLASS_BITS
BITS = 14
#: Updates after the first.
UPDATES = 2
RATE = 0.4
#: Added to observed and expected counts, so that rare features weigh little.
SMOOTHING = 4.0
#: Words whose counts every task knows.
FREQUENT = 4096
#: Text for each part of the word counts, and the least number of parts.
PART_BYTES = 128_000_000
LEAST_PARTS = 8
#: Words that a task counts before it passes them on.
COUNTED_WORDS = 2_000_000
SLICES = 128
CHUNK = 1024
END = np.uint64(0x656E64 << 16)
_CLASS = np.uint64(CLASSES - 1)
_LOWER = bytes(range(256)).lower()
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)]
_EVENTS = "part int, words binary, docs binary, lengths binary, sums binary"
_SUMS = ["n_tokens", "n_known", "counted", "modelled"]


def tokens(run: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of the texts, each a hash with the word's class in its lowest bits, and the place of each end token."""
    run = [x.translate(_LOWER) for x in run]
    words, first, begin, end = word_hashes(run, places=True)
    data = np.frombuffer(b" ".join(run) + b" ", np.uint8)
    ending = data[end - 1].astype(np.uint64) << np.uint64(8) | data[np.maximum(end - 2, begin)]
    ends = first[1:] + np.arange(len(run))
    out = np.full(len(words) + len(run), END)
    is_word = np.ones(len(out), bool)
    is_word[ends] = False
    out[is_word] = words & ~_CLASS | (ending + np.uint64(1)) * _MIX[0] >> np.uint64(64 - CLASS_BITS)
    return out, ends


def group_of(found: np.ndarray) -> np.ndarray:
    """Number of each token's group among those of all classes."""
    return ((found & _CLASS) << np.uint64(CLASS_BITS) | found >> np.uint64(CLASS_BITS) & _CLASS).astype(np.int64)


def part_of(found: np.ndarray, parts: int) -> np.ndarray:
    return ((found >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)


def steps(found: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """For the choice of classes and that of groups: each token's set of outcomes, its outcome, and its features' rows."""
    previous = np.concatenate(([END], found))[: len(found)]
    skip = np.concatenate(([END, END], found))[: len(found)]
    skip[previous == END] = END
    features = previous, skip ^ _MIX[0], previous * _MIX[1] + skip, previous & _CLASS, skip & _CLASS | np.uint64(1 << 20)
    hashes = [mixed(x * _MIX[2]) for x in features]
    own, group = np.divmod(group_of(found), CLASSES)
    rows = [(h >> np.uint64(64 - BITS)).astype(np.int64) for h in hashes]
    inside = [own << (BITS - CLASS_BITS) | (h & np.uint64(2 ** (BITS - CLASS_BITS) - 1)).astype(np.int64) for h in hashes]
    return [(np.zeros_like(own), own, rows), (own, group, inside)]


@dataclass
class MaxentModel:
    priors: list[np.ndarray]  # log shares of the classes (one row), and of the groups in each class
    weights: np.ndarray  # by step, feature row and outcome
    group_sizes: np.ndarray  # training tokens and different words of each group, and one for unseen words
    frequent: np.ndarray  # sorted
    frequent_counts: np.ndarray
    counts: DataFrame  # (part, known, counts) of all words
    parts: int
    train_tokens: int
    distinct: int

    def log_probability(self, found: np.ndarray, expected: np.ndarray | None = None) -> np.ndarray:
        """Natural logarithm of the probability of each token's group; adds all outcomes' probabilities to ``expected``."""
        out = np.zeros(len(found))
        for step, (choice, outcome, rows) in enumerate(steps(found)):
            prior, weights = self.priors[step], self.weights[step]
            for a in range(0, len(found), CHUNK):
                part = slice(a, a + CHUNK)
                odds = np.zeros((len(choice[part]), CLASSES), np.float32)  # numpy adds arrays sent from elsewhere up slowly
                odds += prior[choice[part]]
                for row in rows:
                    odds += weights[row[part]]
                chosen = odds[np.arange(len(odds)), outcome[part]]
                total = np.exp(odds, out=odds).sum(axis=1, keepdims=True)
                out[part] += chosen - np.log(total[:, 0])
                if expected is not None:
                    odds /= total
                    for row in rows:
                        cells = row[part][:, None] * CLASSES + np.arange(CLASSES)
                        np.add.at(expected[step].reshape(-1), cells.reshape(-1), odds.reshape(-1))
        return out

    def moved(self, observed: np.ndarray, expected: np.ndarray) -> MaxentModel:
        step = RATE * np.log((observed + SMOOTHING) / (expected + SMOOTHING))
        return replace(self, weights=(self.weights + step).astype(np.float32))


def observe(found: np.ndarray, observed: np.ndarray) -> None:
    """Add to ``observed`` how often each feature row met each outcome."""
    for step, (_, outcome, rows) in enumerate(steps(found)):
        for row in rows:
            observed[step] += np.bincount(row * CLASSES + outcome, minlength=observed[step].size).reshape(observed[step].shape)


def added_up(texts: DataFrame, tables: int, add: Callable[[np.ndarray, np.ndarray], None]) -> np.ndarray:
    """Sum over all texts of what ``add`` puts into ``tables`` tables of the weights' shape.

    Tables travel in slices, and those of many tasks are added one after the other.
    """
    shape = tables, 2, 2**BITS, CLASSES
    columns = "slice int, total binary"

    def by_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for _, run in blocks(batch["text"].tolist()):
                total = np.zeros(shape, np.float32) if total is None else total
                add(tokens(run)[0], total)
        if total is not None:
            yield pd.DataFrame({"slice": range(SLICES), "total": [x.tobytes() for x in np.split(total.reshape(-1), SLICES)]})

    def over_tasks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, total in zip(batch["slice"], batch["total"]):
                totals[number] = totals.get(number, 0.0) + np.frombuffer(total, np.float32).astype(float)
        yield pd.DataFrame({"slice": list(totals), "total": [x.astype(np.float32).tobytes() for x in totals.values()]})

    sums = stored(texts.select("text").mapInPandas(by_task, columns).repartition("slice").mapInPandas(over_tasks, columns), "gradients")
    out = np.zeros((SLICES, int(np.prod(shape)) // SLICES), np.float32)
    for row in sums.toLocalIterator():
        out[row.slice] = np.frombuffer(row.total, np.float32)
    return out.reshape(shape)


def merged(words: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different words in order, and the sum of each one's counts."""
    order = np.argsort(words)
    words, n = words[order], n[order]
    first = np.flatnonzero(np.append(True, words[1:] != words[:-1])[: len(words)])
    return words[first], np.add.reduceat(n, first) if len(first) else n


def count_words(texts: DataFrame, parts: int) -> DataFrame:
    """All words' counts, a row for each part: known (sorted words), counts, and the tokens and words of each group."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def passed_on() -> pd.DataFrame:
            words, n = merged(*map(np.concatenate, zip(*held)))
            held.clear()
            part = part_of(words, parts)
            rows = [(i, words[part == i].tobytes(), n[part == i].tobytes()) for i in np.unique(part)]
            return pd.DataFrame(rows, columns=["part", "known", "counts"])

        for batch in batches:
            for _, run in blocks(batch["text"].tolist()):
                held.append(np.unique(tokens(run)[0], return_counts=True))
                if sum(len(words) for words, _ in held) > COUNTED_WORDS:
                    yield passed_on()
        if held:
            yield passed_on()

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        words, n = merged(np.frombuffer(b"".join(rows["known"]), np.uint64), np.frombuffer(b"".join(rows["counts"]), np.int64))
        group = group_of(words)
        top = np.argsort(-n, kind="stable")[:FREQUENT]
        return pd.DataFrame({
            "part": rows["part"].iloc[:1].tolist(), "known": [words.tobytes()], "counts": [n.tobytes()],
            "group_tokens": [np.bincount(group, n, CLASSES**2).astype(np.int64)], "group_words": [np.bincount(group, minlength=CLASSES**2)],
            "top": [words[top].view(np.int64)], "top_counts": [n[top]]})

    found = texts.select("text").mapInPandas(count, "part int, known binary, counts binary")
    return stored(found.groupBy("part").applyInPandas(
        merge, "part int, known binary, counts binary, group_tokens array<long>, group_words array<long>,"
               "top array<long>, top_counts array<long>"), "word-counts")


def train(texts: DataFrame) -> MaxentModel:
    """Fit the model on all rows of (text)."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(LEAST_PARTS, size // PART_BYTES)
    counts = count_words(texts, parts)
    sizes = np.zeros((2, CLASSES**2), np.int64)
    by_group = counts.select(F.posexplode(F.arrays_zip("group_tokens", "group_words")).alias("i", "x"))
    for row in by_group.groupBy("i").agg(F.sum("x.group_tokens").alias("n"), F.sum("x.group_words").alias("v")).collect():
        sizes[:, row.i] = row.n, row.v
    top = counts.select(F.explode(F.arrays_zip("top", "top_counts")).alias("x")).select("x.*")
    top = top.orderBy(F.desc("top_counts"), "top").limit(FREQUENT).collect()
    frequent, n = np.array([r.top for r in top], np.int64).view(np.uint64), np.array([r.top_counts for r in top], np.int64)
    order = np.argsort(frequent)
    groups = (sizes.sum(axis=0) + 1).reshape(CLASSES, CLASSES)
    of_class = groups.sum(axis=1)
    priors = [np.log(of_class / of_class.sum())[None].astype(np.float32), np.log(groups / of_class[:, None]).astype(np.float32)]
    model = MaxentModel(priors, np.zeros((2, 2**BITS, CLASSES), np.float32), groups.reshape(-1), frequent[order], n[order],
                        counts.select("part", "known", "counts"), parts, int(sizes[0].sum()), int(sizes[1].sum()))

    observed = added_up(texts, 1, lambda found, total: observe(found, total[0]))[0]
    shares = np.exp(priors[0]), np.repeat(np.exp(priors[1]), 2 ** (BITS - CLASS_BITS), axis=0)
    model = model.moved(observed, np.stack([x.sum(axis=1, keepdims=True) * share for x, share in zip(observed, shares)]))
    for _ in range(UPDATES):
        weighed = replace(model, counts=None)  # tasks can't hold a DataFrame

        def compare(found: np.ndarray, total: np.ndarray) -> None:
            observe(found, total[0])
            weighed.log_probability(found, total[1])

        model = model.moved(*added_up(texts, 2, compare))
    return model


def score(docs: DataFrame, model: MaxentModel) -> DataFrame:
    """For every row of (doc_id, text): n_tokens, n_known, base_score and score, as log10.

    ``base_score`` comes from word counts with one added to each, ``score`` from the model.
    Tasks that read texts apply the softmaxes; words that aren't frequent then go to the part that has their counts.
    """
    weighed = replace(model, counts=None)
    every = float(np.log10(model.train_tokens + model.distinct + 1))

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        in_group = np.log10(weighed.group_sizes)
        known, counts = np.append(weighed.frequent, 0), np.append(weighed.frequent_counts, 0)
        for batch in batches:
            ids = batch["doc_id"].to_numpy(np.int64)
            for first, run in blocks(batch["text"].tolist()):
                found, ends = tokens(run)
                lengths = np.diff(ends, prepend=-1)
                total = lambda x: np.add.reduceat(x, ends - lengths + 1)
                at = np.searchsorted(weighed.frequent, found)
                frequent = known[at] == found
                n = np.where(frequent, counts[at], 0)
                modelled = weighed.log_probability(found) / np.log(10) - in_group[group_of(found)]
                sums = np.stack([lengths, total((n > 0).astype(float)), total(np.log10(n + 1)), total(modelled)])
                rows = [(first % weighed.parts, None, ids[first : first + len(run)].tobytes(), None, sums.tobytes())]
                rest = np.flatnonzero(~frequent)
                part = part_of(found[rest], weighed.parts)
                order = np.argsort(part, kind="stable")
                text = np.repeat(np.arange(first, first + len(run)), lengths)
                for at in np.split(rest[order], np.flatnonzero(np.diff(part[order])) + 1):
                    if len(at):
                        own, n = np.unique(text[at], return_counts=True)
                        rows.append((int(part_of(found[at[:1]], weighed.parts)[0]), found[at].tobytes(), ids[own].tobytes(), n.tobytes(), None))
                yield pd.DataFrame(rows, columns=["part", "words", "docs", "lengths", "sums"])

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, known, counts = None, np.zeros(1, np.uint64), np.zeros(1, np.int64)
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.part != part:
                    part, known, counts = row.part, np.zeros(1, np.uint64), np.zeros(1, np.int64)
                if row.known is not None:
                    known = np.append(np.frombuffer(row.known, np.uint64), np.uint64(0))
                    counts = np.append(np.frombuffer(row.counts, np.int64), 0)
                    continue
                ids = np.frombuffer(row.docs, np.int64)
                if row.sums is not None:
                    sums = np.frombuffer(row.sums).reshape(len(_SUMS), -1)
                else:
                    words, lengths = np.frombuffer(row.words, np.uint64), np.frombuffer(row.lengths, np.int64)
                    at = np.searchsorted(known[:-1], words)
                    n = np.where(known[at] == words, counts[at], 0)
                    total = lambda x: np.add.reduceat(x, np.cumsum(lengths) - lengths)
                    sums = np.stack([np.zeros(len(ids)), total((n > 0).astype(float)), total(np.log10(n + 1)), np.zeros(len(ids))])
                yield pd.DataFrame({"doc_id": ids} | dict(zip(_SUMS, sums)))

    events = docs.select("doc_id", "text").mapInPandas(follow, _EVENTS)
    # A part's counts come before the words to look up.
    rows = events.unionByName(model.counts, allowMissingColumns=True).repartition("part").sortWithinPartitions("part", F.col("known").isNull())
    found = rows.mapInPandas(look_up, "doc_id long, " + ", ".join(f"{x} double" for x in _SUMS))
    found = stored(found.groupBy("doc_id").agg(*[F.sum(x).alias(x) for x in _SUMS]), "text-scores")
    return found.select(
        "doc_id", F.col("n_tokens").cast("long"), F.col("n_known").cast("long"),
        (F.col("counted") - F.col("n_tokens") * every).alias("base_score"), (F.col("counted") + F.col("modelled")).alias("score"))
