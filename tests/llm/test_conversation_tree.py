"""The tree of conversation openings against a version that lists every opening."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from paxflow.llm import conversation_tree

SCHEMA = "conv_id long, turn long, role string, text string, n_convs string"


def tree(conversations):
    """(conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_words) of every opening."""
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for opening in members:
        if opening:
            children[opening[:-1]].append(opening)
    leaves, saved = {}, {}
    for opening in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", opening[-1][1])) if opening else 0
        below = children[opening]
        leaves[opening] = sum(leaves[x] for x in below) if below else 1
        saved[opening] = (len(members[opening]) - 1) * words + sum(saved[x] for x in below)
    return sorted(
        ((min(members[x]), len(x), min(members[x[:-1]]) if x else -1, len(members[x]), len(children[x]), leaves[x], saved[x])
         for x in members))


def grown(spark, rows, **options):
    nodes, ends = conversation_tree.grow(spark.createDataFrame(rows, SCHEMA), **options)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words"]
    return sorted(map(tuple, nodes.select(columns).fillna(-1).collect())), nodes, ends


@pytest.mark.parametrize("band", [2, 3, 16])
def test_equals_all_openings(spark, band):
    """Deep and shallow conversations made up for the test: copies, branches, blanks and nulls."""
    rng = random.Random(band)
    conversations = {7: (("", ""), ("user", "")), 8: (("user", "two words"),) * 30, 9: (("user", "two words"),) * 30}
    while len(conversations) < 30:
        start = rng.choice(list(conversations.values()))
        more = tuple((rng.choice(("user", "assistant")), rng.choice(("a", "b c", "d\te  f"))) for _ in range(rng.randrange(4)))
        conversations[100 + len(conversations)] = start[: rng.randrange(len(start) + 1)] + more or start
    rows = [(c, i, role or None, text or None, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    got, _, _ = grown(spark, rows, band=band)
    assert got == tree(conversations)


def test_odd_turn_numbers(spark):
    """A null turn number comes first; turns of one number are ordered by role and text, and copies are kept."""
    rows = [(1, 3, "user", "c", ""), (1, None, "user", "a", ""), (1, 3, "user", "b", ""), (1, 3, "user", "b", ""),
            (2, 0, "user", "a", ""), (2, 9000, "user", "b", ""), (None, 0, "user", "a", "")]
    turns = lambda texts: tuple(("user", x) for x in texts)
    got, _, _ = grown(spark, rows)
    assert got == tree({1: turns("abbc"), 2: turns("ab")})


def test_conversations_without_turns_and_empty_table(spark):
    got, nodes, ends = grown(spark, [(5, 0, "user", "a", "")], conversations=spark.createDataFrame([(3,), (5,), (4,)], "conv_id long"))
    assert got == tree({3: (), 4: (), 5: (("user", "a"),)})
    digests = nodes.join(conversation_tree.joined_ids_sha256(ends), "node").select("depth", "sha256").collect()
    assert {tuple(x) for x in digests} == {(d, hashlib.sha256(ids.encode()).hexdigest()) for d, ids in ((0, "3,4"), (1, "5"))}
    got, _, ends = grown(spark, [])
    assert got == [] and ends.count() == 0


def test_ids_of_many_conversations_are_joined_in_order(spark):
    ids = [*range(0, 20_000, 3), 10**12]
    ends = spark.range(1).select(conversation_tree.no_turns()).crossJoin(spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    digest = hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert [x.sha256 for x in conversation_tree.joined_ids_sha256(ends.repartition(5)).collect()] == [digest]
