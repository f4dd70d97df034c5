"""Shuffled shards hold every row once, in a random order that a seed fixes."""

from collections import Counter, defaultdict

import pytest

from paxflow.llm import sharding
from tests.llm.data import documents


def frame(spark, rows):
    """With columns named like those of the result."""
    return spark.createDataFrame([(i, text, "x", None) for i, text in rows], "doc_id long, text string, shard string, slot int")


@pytest.mark.parametrize("n, shards", [(0, 3), (2, 5), (103, 4), (120, 8)])
def test_shards_hold_all_rows_evenly(spark, n, shards):
    rows = documents(150)[:n]
    rows = rows[:-3] + [(None, None), (None, "no id"), (None, "no id")] if n > 3 else rows
    got = sharding.write_shards(frame(spark, rows), shards, bucket_bytes=5000).collect()
    assert Counter((x.record.doc_id, x.record.text) for x in got) == Counter(rows)
    assert {(x.record.shard, x.record.slot) for x in got} <= {("x", None)}
    slots = defaultdict(list)
    for x in got:
        slots[x.shard].append(x.slot)
    assert sorted(slots) == list(range(min(n, shards)))
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert n == 0 or max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_order_follows_from_the_seed(spark):
    def order(seed, parts):
        written = sharding.write_shards(frame(spark, documents(400)).repartition(parts), 4, seed, bucket_bytes=20_000)
        return [x.record.doc_id for x in sorted(written.collect(), key=lambda x: (x.shard, x.slot))]

    first = order(1, 2)
    assert first == order(1, 5) != order(2, 2)
    # In a random order, about half of all neighbours fall.
    assert 150 < sum(a > b for a, b in zip(first, first[1:])) < 250

