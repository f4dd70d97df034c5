"""Gradient-boosted regression trees that stop by validation error.

Each tree is fitted to what the trees before it leave over, and adds a small part of it.
After every tree the error on the validation rows is measured; ``patience`` trees after
the lowest one, fitting stops and the trees up to there are kept.

All trees are grown in one Spark stage. Its tasks hold their share of the rows, binned to
a byte a feature, and exchange only sums for each tree node, feature and bin, from which
every task finds the same splits. One job for each tree level, as in MLlib's boosting,
would take most of its time to start. Residuals are summed in whole units of 1/1024, so
the trees don't depend on how rows are dealt over tasks. If an executor is lost, Spark
repeats the stage.

One task takes ``TASK_ROWS`` rows. Several tasks need a free slot each and no dynamic
allocation, and wait about a second for each exchange, of which a tree needs six.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import BarrierTaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of one task: 20 million feature bytes, and some more for each row's residual.
TASK_ROWS = 1_000_000
BINS = 64
_UNIT = 1024.0
MODEL_SCHEMA = ("tree int, split_features array<int>, thresholds array<double>, leaf_values array<double>, "
                "validation_error double")


@dataclass(frozen=True)
class Settings:
    """How trees are grown. Shares of rows and features are drawn anew for each tree."""

    depth: int = 5
    learning_rate: float = 0.03
    row_share: float = 0.8
    feature_share: float = 0.8
    least_leaf_rows: int = 5
    most_trees: int = 1000
    patience: int = 50
    seed: int = 42


def _drawn(ids: np.ndarray, tree: int, settings: Settings) -> np.ndarray:
    """Which rows a tree is fitted to, by a hash of their ids."""
    with np.errstate(over="ignore"):
        h = (ids ^ np.uint64(settings.seed + 1_000_003 * (tree + 1))) * np.uint64(0x9E3779B97F4A7C15)
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h >> np.uint64(40)) < settings.row_share * 2**24


class _Sums:
    """Adds up arrays over all tasks of the stage."""

    def __init__(self, several: bool):
        self.context = BarrierTaskContext.get() if several else None

    def __call__(self, part: np.ndarray) -> np.ndarray:
        if self.context is None:
            return part
        parts = self.context.allGather(b64encode(part.tobytes()).decode())
        return sum(np.frombuffer(b64decode(x), part.dtype) for x in parts).reshape(part.shape)


def _best_splits(counts: np.ndarray, sums: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """For each node: the place of its best feature, the last bin on the left, the means left and right, and whether to split."""
    left_n, left = counts.cumsum(2), sums.cumsum(2)
    right_n, right = left_n[:, :, -1:] - left_n, left[:, :, -1:] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        means = left / left_n, right / right_n
        gain = left * means[0] + right * means[1] - (left + right) ** 2 / (left_n + right_n)
    gain = np.where((left_n >= least) & (right_n >= least), gain, -1.0).reshape(len(gain), -1)
    best, every = gain.argmax(1), np.arange(len(gain))
    left, right = (m.reshape(gain.shape)[every, best] for m in means)
    return best // counts.shape[2], best % counts.shape[2], left, right, gain[every, best] > 1e-9


def grow_trees(bins: np.ndarray, target: np.ndarray, ids: np.ndarray, validation: np.ndarray, start: float,
               settings: Settings, total: _Sums) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, float]]:
    """(split feature or -1, last bin on the left, value, validation error) of each tree.

    Nodes are numbered from the root, 0; those below node i are 2i + 1 and 2i + 2.
    ``bins`` holds one row for each feature.
    """
    n_features, depth = len(bins), settings.depth
    predicted = np.full(len(target), start)
    best, best_tree = np.inf, -1
    for tree in range(settings.most_trees):
        features = np.sort(np.random.default_rng((settings.seed, tree)).permutation(n_features)[
            : max(1, round(settings.feature_share * n_features))])
        rows = np.flatnonzero(~validation & _drawn(ids, tree, settings))
        residual = np.rint((target[rows] - predicted[rows]) * _UNIT)
        drawn = bins[np.ix_(features, rows)]
        split, last, value = np.full(2 ** (depth + 1) - 1, -1), np.zeros(2 ** (depth + 1) - 1, int), np.zeros(2 ** (depth + 1) - 1)
        node = np.zeros(len(rows), np.int64)  # place among the nodes of a level
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            sums = np.zeros((2, width, len(features), BINS))
            for i in range(len(features)):
                place = node * BINS + drawn[i]
                sums[0, :, i] = np.bincount(place, minlength=width * BINS).reshape(width, BINS)
                sums[1, :, i] = np.bincount(place, residual, width * BINS).reshape(width, BINS)
            chosen, bin_, left, right, helps = _best_splits(*total(sums), settings.least_leaf_rows)
            nodes = first + np.flatnonzero(helps)
            split[nodes], last[nodes] = features[chosen[helps]], bin_[helps]
            value[2 * nodes + 1], value[2 * nodes + 2] = left[helps], right[helps]
            if not helps.all():  # rows in a leaf rest there
                moving = helps[node]
                node, residual, drawn = node[moving], residual[moving], drawn[:, moving]
            node = 2 * node + (drawn[chosen[node], np.arange(len(node))] > bin_[node])
        value *= settings.learning_rate / _UNIT

        node = np.zeros(len(target), np.int64)
        for _ in range(depth):
            inner = split[node] >= 0
            right = bins[split[node], np.arange(len(node))] > last[node]
            node = np.where(inner, 2 * node + 1 + right, node)
        predicted += value[node]
        wrong = np.rint(np.abs(target - predicted)[validation] * _UNIT)
        wrong, n = total(np.array([wrong.sum(), len(wrong)]))
        error = wrong / n / _UNIT if n else 0.0
        yield split, last, value, error
        if error < best or not n:
            best, best_tree = error, tree
        elif tree - best_tree >= settings.patience:
            return


def fit(rows: DataFrame, features: list[str], target: str, validation: str, row_id: Column,
        settings: Settings = Settings(), task_rows: int = TASK_ROWS) -> DataFrame:
    """The kept trees, one row each; without validation rows, all ``most_trees``.

    ``rows`` has no nulls in ``features`` and ``target``; ``row_id`` is a long by which rows
    are drawn for a tree. Without training rows there is no tree.
    """
    known = F.when(~F.col(validation), F.col(target))
    count, start = rows.agg(F.count("*"), F.avg(known)).first()
    if start is None:
        return rows.sparkSession.createDataFrame([], MODEL_SCHEMA)
    inner = [i / BINS for i in range(1, BINS)]
    edges = [np.unique(x) for x in rows.where(~F.col(validation)).approxQuantile(features, inner, 0.001)]
    tasks = -(-count // task_rows)

    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bins, rest = [], []
        for batch in batches:
            bins.append(np.stack([np.searchsorted(e, batch[f].to_numpy(float)).astype(np.uint8) for f, e in zip(features, edges)]))
            rest.append(batch[["id", "target", "validation"]])
        first = not tasks > 1 or BarrierTaskContext.get().partitionId() == 0
        rest = pd.concat(rest) if rest else pd.DataFrame({"id": np.zeros(0, int), "target": 0.0, "validation": False})
        bins = np.concatenate(bins, 1) if bins else np.zeros((len(features), 0), np.uint8)
        trees = [(-1, [-1], [0.0], [start], None)]
        for tree, (split, last, value, error) in enumerate(grow_trees(
                bins, rest["target"].to_numpy(float), rest["id"].to_numpy(np.int64).view(np.uint64),
                rest["validation"].to_numpy(bool), start, settings, _Sums(tasks > 1))):
            limits = [float(edges[f][b]) if f >= 0 else 0.0 for f, b in zip(split, last)]
            trees.append((tree, split.tolist(), limits, value.tolist(), error))
        errors = [t[4] for t in trees[1:]]
        if first:  # all tasks have grown the same trees
            yield pd.DataFrame(trees[: int(np.argmin(errors)) + 2] if any(errors) else trees,
                               columns=["tree", "split_features", "thresholds", "leaf_values", "validation_error"])

    columns = [*[F.col(f).cast("double") for f in features], row_id.alias("id"),
               F.col(target).cast("double").alias("target"), F.col(validation).alias("validation")]
    return rows.select(*columns).repartition(tasks).mapInPandas(grow, MODEL_SCHEMA, barrier=tasks > 1)


def predictor(trees: list, features: list[str]) -> Column:
    """Column: the prediction of the collected trees (a thousand at most) for a row with ``features``; null without trees."""
    if not trees:
        return F.lit(None).cast("double")
    start = sum(t.leaf_values[0] for t in trees if t.tree < 0)
    grown = [(np.array(t.split_features), np.array(t.thresholds), np.array(t.leaf_values))
             for t in sorted(trees, key=lambda t: t.tree) if t.tree >= 0]

    @F.pandas_udf("double")
    def predict(*values: pd.Series) -> pd.Series:
        x = np.stack([v.to_numpy(float) for v in values])
        every = np.arange(x.shape[1])
        out = np.full(x.shape[1], float(start))
        for split, limit, value in grown:
            node = np.zeros(x.shape[1], np.int64)
            for _ in range(len(split).bit_length() - 1):
                right = x[split[node], every] > limit[node]
                node = np.where(split[node] >= 0, 2 * node + 1 + right, node)
            out += value[node]
        return pd.Series(out)

    return predict(*[F.col(f).cast("double") for f in features])
