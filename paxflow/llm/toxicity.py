"""Toxicity scores from a learned lexicon, tolerant of misspelling and aware of quotation.

Training finds the words and word beginnings that labelled toxic texts have far more often
than chance allows, each time between other words: copies of a text with a few changes
would else make all its rare words telling. Scoring finds them in each text, misspelled ones included (see
``lexicon``), and looks at the words around each find: between quotation marks it counts
as quoted, else as said by the text itself. A logistic model, fitted on all labelled
texts, turns the four counts (exact or misspelled, direct or quoted) into a score.

Null and empty texts have no finds and get the score of such texts. Rows without a label
are not learned from; without any labelled rows of both kinds every score is 0. Repeated
texts count once in training.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .lexicon import Lexicon
from .names import unused_name
from .storage import stored

#: The lexicon holds the most telling terms, so many at most.
MOST_TERMS = 5_000
#: Natural logarithm of how unlikely a term's share of toxic texts must be by chance.
LEAST_EVIDENCE = 12.0
STEM_LENGTHS = (4, 5)
WINDOW = 6
#: More finds of one kind than this say no more.
MOST_COUNT = 12
#: Rows of a file that one bitmap of Spark's stands for.
BLOCK_ROWS = 32_768
FEATURES = ["exact", "fuzzy", "exact_quoted", "fuzzy_quoted"]
_WORD = re.compile(r"[^\W\d_]+")
_QUOTES = re.compile("[\"“”„«»]")


@dataclass
class ToxicityModel:
    terms: list[str]
    weights: list[float]  # of FEATURES, then the constant

    def score(self, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(np.log1p(counts) @ np.array(self.weights[:-1]) + self.weights[-1])))


def find_terms(text: str | None, lexicon: Lexicon) -> list[int]:
    """Number of finds for each of ``FEATURES``, up to ``MOST_COUNT``."""
    lowered = (text or "").lower()
    kinds = {word: kind for word in set(_WORD.findall(lowered)) if (kind := lexicon.match(word))}
    found: Counter = Counter()
    if kinds:
        pieces = lowered.split()
        for i, piece in enumerate(pieces):
            for word in _WORD.findall(piece):
                if kind := kinds.get(word):
                    before, _, after = piece.partition(word)
                    around = " ".join(pieces[max(0, i - WINDOW) : i]) + before, after + " ".join(pieces[i + 1 : i + 1 + WINDOW])
                    found[kind + "_quoted" * all(map(_QUOTES.search, around))] += 1
    return [min(MOST_COUNT, found[x]) for x in FEATURES]


def telling_terms(labelled: DataFrame) -> list[str]:
    """Words and beginnings (``begin*``) whose share of toxic texts can't be chance."""
    toxic = {r.toxic: r.n for r in labelled.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not toxic.get(1) or not toxic.get(0):
        return []
    base = toxic[1] / (toxic[0] + toxic[1])
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    stems = [F.transform(F.filter("words", lambda w, n=n: F.length(w) > n), lambda w, n=n: F.concat(F.left(w, F.lit(n)), F.lit("*")))
             for n in STEM_LENGTHS]
    terms = labelled.select("toxic", words.alias("words")).select(
        "toxic", F.explode(F.array_distinct(F.concat("words", *stems))).alias("term")).where("length(term) > 2")
    counts = terms.groupBy("term").agg(F.sum("toxic").alias("t"), F.count("*").alias("n"))
    found = [r.term for r in _beyond_chance(counts, base).orderBy(F.desc("evidence"), "term").limit(MOST_TERMS).collect()]
    places = _places(labelled, found).distinct().groupBy("term").agg(F.sum("toxic").alias("t"), F.count("*").alias("n"))
    return sorted(r.term for r in _beyond_chance(places, base).collect())


def _beyond_chance(counts: DataFrame, base: float) -> DataFrame:
    """The terms that are toxic ``t`` of ``n`` times, which can't be chance where a share of ``base`` is toxic."""
    counts, share = counts.where(F.col("t") > base * F.col("n")), F.col("t") / F.col("n")
    clean = F.when(share < 1, (F.col("n") - F.col("t")) * F.log((1 - share) / (1 - base))).otherwise(0.0)
    counts = counts.withColumn("evidence", F.col("t") * F.log(share / base) + clean)
    return counts.where((F.col("evidence") >= LEAST_EVIDENCE) & (share >= 0.5 + base / 2))


def _places(labelled: DataFrame, terms: list[str]) -> DataFrame:
    """(term, toxic, around) for every find of ``terms``; around is the word before and the word after it."""
    wanted = set(terms)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, known = [], {}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = ["", *_WORD.findall(text.lower()), ""]
                for i, word in enumerate(words[1:-1]):
                    if word not in known:
                        known[word] = wanted.intersection([word, *[word[:n] + "*" for n in STEM_LENGTHS if len(word) > n]])
                    for term in known[word]:
                        rows.append((term, toxic, f"{words[i]} {words[i + 2]}"))
            yield pd.DataFrame(rows, columns=["term", "toxic", "around"])

    return labelled.select("text", "toxic").mapInPandas(find, "term string, toxic long, around string")


def fit_weights(counts: np.ndarray, toxic: np.ndarray, total: np.ndarray) -> list[float]:
    """Logistic regression by Newton steps on rows that stand for ``total`` texts each."""
    x = np.column_stack((np.log1p(counts), np.ones(len(counts))))
    w, ridge = np.zeros(x.shape[1]), np.diag([0.5] * counts.shape[1] + [1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (total * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (toxic - total * p) - ridge @ w)
    return w.tolist()


def _counted(rows: DataFrame, terms: list[str]) -> DataFrame:
    """``rows`` with the counts of ``FEATURES`` in their texts."""
    state: dict = {}

    @F.pandas_udf(", ".join(f"{x} long" for x in FEATURES))
    def count(texts: pd.Series) -> pd.DataFrame:
        if "lexicon" not in state:
            state["lexicon"] = Lexicon(terms)
        return pd.DataFrame([find_terms(x, state["lexicon"]) for x in texts], columns=FEATURES, dtype="int64")

    rows = rows.drop(*FEATURES)
    found = unused_name(rows, "found")
    return rows.withColumn(found, count("text")).select("*", f"{found}.*").drop(found)


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The different texts of ``docs`` (a table read from Parquet files) that ``labels`` (doc_id, toxic) mark, with toxic.

    Labels meet digests of the texts, and the first document of each digest is noted in
    bitmaps, one bit for each row of a file. Texts are so picked where they are read; none is shuffled.
    """
    labels = labels.where("toxic in (0, 1)")
    row = F.col("_metadata.row_index")
    block, place = F.floor(row / BLOCK_ROWS), (row % BLOCK_ROWS).cast("int")
    at = F.struct(F.col("_metadata.file_path").alias("file"), block.alias("block"), place.alias("place"))
    digests = docs.where("text is not null").select("doc_id", F.sha2("text", 256).alias("digest"), at.alias("at"))
    first = digests.join(labels, "doc_id").groupBy("digest").agg(F.max(F.col("toxic").cast("long")).alias("toxic"), F.min("at").alias("at"))
    bits = [F.bitmap_construct_agg(F.when(F.col("toxic") == x, F.col("at.place"))).alias(name) for x, name in enumerate(("clean", "toxic"))]
    marks = F.broadcast(stored(first.groupBy("at.file", "at.block").agg(*bits), "label-marks"))
    rows = docs.select("text", at.alias("at")).join(marks, (F.col("at.file") == F.col("file")) & (F.col("at.block") == F.col("block")))
    byte = lambda bitmap: F.conv(F.hex(F.substring(bitmap, F.floor(F.col("at.place") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = lambda bitmap: F.getbit(byte(bitmap), F.col("at.place") % 8) == 1
    return rows.select("text", F.when(marked("toxic"), 1).when(marked("clean"), 0).cast("long").alias("toxic")).where("toxic is not null")


def train(labelled: DataFrame) -> ToxicityModel:
    """Learn from all rows of (text, toxic)."""
    labelled = labelled.where("toxic in (0, 1) and text is not null")
    return train_on_different(labelled.groupBy("text").agg(F.max(F.col("toxic").cast("long")).alias("toxic")))


def train_on_different(labelled: DataFrame) -> ToxicityModel:
    """Learn from rows of (text, toxic) in which no text occurs twice, such as ``labelled_texts`` gives."""
    labelled = stored(labelled, "labelled-texts")  # read several times
    terms = telling_terms(labelled)
    counted = _counted(labelled.select("toxic", "text"), terms)
    table = counted.groupBy(*FEATURES).agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).toPandas()  # MOST_COUNT bounds its rows
    if not 0 < table["toxic"].sum() < table["n"].sum():
        return ToxicityModel([], [0.0] * len(FEATURES) + [float("-inf")])
    return ToxicityModel(terms, fit_weights(table[FEATURES].to_numpy(float), table["toxic"].to_numpy(float), table["n"].to_numpy(float)))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with the counts of ``FEATURES`` and the score of its texts (replacing columns of these names)."""
    weights = [F.log1p(x) * w for x, w in zip(FEATURES, model.weights)]
    logit = sum(weights, F.lit(model.weights[-1]))
    return _counted(docs, model.terms).withColumn("score", 1 / (1 + F.exp(-logit)))
