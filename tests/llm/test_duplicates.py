"""Searches for repeated text against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from paxflow.llm import decontamination, line_dedup, repeated_passages, simhash
from paxflow.llm.suffix_sort import deep_shallow_order
from tests.llm.data import documents, frame, sentence

ROWS = documents()


def test_suffixes_are_sorted():
    rng = random.Random(3)
    text = bytes(rng.choice(b"ab") for _ in range(60)) * 4 + b"\0" * 50
    suffixes = [text[i:] for i in range(len(text))] + [text, b""]
    assert [suffixes[i] for i in deep_shallow_order(suffixes)] == sorted(suffixes)


@pytest.mark.parametrize("most_pieces", [2000, 2])
def test_repeated_passages(spark, monkeypatch, most_pieces):
    monkeypatch.setattr(repeated_passages, "MOST_PIECES", most_pieces)
    counts = Counter()
    for _, text in ROWS:
        data = (text or "").encode()
        counts.update(data[i : i + 400] for i in range(len(data) - 399))
    found = repeated_passages.without_repeats(frame(spark, ROWS)).collect()
    assert len(found) == len(ROWS)
    for row in found:
        data = (ROWS[row.doc_id][1] or "").encode()
        covered = set()
        for i in range(len(data) - 399):
            if counts[data[i : i + 400]] > 1:
                covered.update(range(i, i + 400))
        assert bytes(row.kept) == bytes(b for i, b in enumerate(data) if i not in covered)


def components(n, links):
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_simhash_links_equal_all_pairs():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 6, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (3, 200)).astype(np.uint64)
    codes = np.unique(base[rng.integers(0, 6, 200)] ^ flips[0] ^ flips[1] ^ flips[2])
    place = {int(c): i for i, c in enumerate(codes)}
    apart = np.bitwise_count(codes[:, None] ^ codes[None, :])
    links = [(place[int(a)], place[int(b)]) for a, b in simhash.links_within(codes, 3)]
    assert components(len(codes), links) == components(len(codes), np.argwhere(apart <= 3).tolist())
    assert len(links) < len(codes)


def test_near_duplicate_documents(spark):
    def code(text):
        words = [x for x in (text or "").lower().replace("\n", " ").replace("\t", " ").split(" ") if x]
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    codes = [code(text) for _, text in ROWS]
    links = [(i, j) for i, a in enumerate(codes) for j, b in enumerate(codes) if (a ^ b).bit_count() <= 3]
    expected = components(len(codes), links)
    for row in simhash.near_duplicates(frame(spark, ROWS), words=3, max_bits=3).collect():
        assert (row.simhash % 2**64, row.component_id) == (codes[row.doc_id], expected[row.doc_id])
    assert simhash.near_duplicates(frame(spark, ROWS).limit(0), words=3, max_bits=3).count() == 0


def test_repeated_lines(spark):
    seen, expected = [], set()
    for doc_id, text in ROWS:
        for number, line in enumerate((text or "").lower().split("\n")):
            words = set(line.replace("\t", " ").split(" ")) - {""}
            if words:
                if any(len(words & x) >= 0.8 * len(words | x) for x in seen):
                    expected.add((doc_id, number))
                seen.append(words)
    assert {tuple(x) for x in line_dedup.repeated_lines(frame(spark, ROWS)).collect()} == expected
    kept = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(frame(spark, ROWS)).collect()}
    for doc_id, text in ROWS:
        lines = None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if (doc_id, i) not in expected)
        assert kept[doc_id] == lines


def test_only_lines_that_may_be_similar_are_compared_by_words(spark, monkeypatch):
    kept, stored = [], line_dedup.stored

    def watched(df, name):
        out = stored(df, name)
        if "words" in out.columns:
            kept.extend(tuple(r.at) for r in out.collect())
        return out

    monkeypatch.setattr(line_dedup, "stored", watched)
    same = " ".join(f"same{i}" for i in range(300))
    texts = [" ".join(f"word{i}of{n}" for i in range(30)) for n in range(50)] + [f"{same} first", f"{same} second"]
    assert [tuple(x) for x in line_dedup.repeated_lines(frame(spark, list(enumerate(texts)))).collect()] == [(51, 0)]
    assert sorted(kept) == [(50, 0), (51, 0)]


def test_long_unlike_lines_with_common_words_are_not_paired(spark, monkeypatch):
    pairs, stored = [], line_dedup.stored

    def watched(df, name):
        out = stored(df, name)
        if name == "line-pairs":
            pairs.extend(out.collect())
        return out

    monkeypatch.setattr(line_dedup, "stored", watched)
    rng = random.Random(5)
    texts = [" ".join(rng.sample([f"word{i}" for i in range(600)], 150)) for _ in range(100)]
    assert line_dedup.repeated_lines(frame(spark, list(enumerate(texts)))).count() == 0
    assert not pairs


def test_benchmark_items(spark):
    rng = random.Random(8)
    items = [(i, sentence(rng, n)) for i, n in enumerate((30, 60, 6, 3))] + [(9, None), (10, " "), (11, "Two words")]
    long = sentence(rng, 3000)
    edited = " ".join(w if i != 12 else "other" for i, w in enumerate(items[1][1].split(" ")))
    rows = ROWS + [(100, f"{long} {items[0][1].upper()} {long}"), (101, f"{long}\n{edited} {long}"), (102, f"so {items[3][1]}"), (103, items[0][1][: len(items[0][1]) // 2])]
    found = decontamination.find_items(frame(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    expected = set()
    for doc_id, text in rows:
        for item_id, item in items:
            if n := min(5, len((item or "").split())):
                wanted = decontamination.shingles(item, n)
                if len(wanted & decontamination.shingles(text, n)) >= 0.8 * len(wanted):
                    expected.add((doc_id, item_id))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert {(100, 0), (101, 1), (102, 3)} <= expected and not any(d == 103 for d, _ in expected)


def test_short_items_with_other_spaces(spark):
    # Made-up text: a no-break space is part of a word.
    item = "who is there\u00a0?"
    rows = [(0, f"he asked {item} and left again"), (1, item), (2, "who is there ? he asked")]
    found = decontamination.find_items(frame(spark, rows), spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 7), (1, 7)}


def test_lines_that_share_a_word_are_shuffled_once(spark, monkeypatch):
    plans, stored = [], line_dedup.stored

    def watched(df, name):
        if name == "line-pairs":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, name)

    monkeypatch.setattr(line_dedup, "stored", watched)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        line_dedup.repeated_lines(frame(spark, ROWS))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    shuffles = [sum("Exchange hashpartitioning(word#" in x and "ReusedExchange" not in x for x in plan.split("\n")) for plan in plans]
    assert sum(shuffles) == 2 * line_dedup.PARTS and max(shuffles) == 1
