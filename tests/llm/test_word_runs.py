"""Runs of repeated phrases against a version that tries every period."""

import random

from paxflow.llm import word_runs
from tests.llm.data import documents, frame


def all_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - at + period >= max(6, 4 * period):
                found.setdefault((at - period, end - at + period), period)
            at = max(end, at + 1)
    return sorted((*run, period) for run, period in found.items())


def without_repetitions(words):
    repeated = {i for start, length, period in all_runs(words) for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in repeated)


def stuttering_texts(n):
    rng = random.Random(4)
    for _ in range(n):
        words = []
        for _ in range(rng.randrange(6)):
            phrase = rng.choices("abc"[: rng.randrange(1, 4)], k=rng.randrange(1, 9))
            words += phrase * rng.randrange(1, 7) + ["d"] * rng.randrange(2)
        yield "\n".join(words)


def test_runs_equal_all_periods():
    texts = list(stuttering_texts(1500))
    for text, (*runs, collapsed) in zip(texts, word_runs.collapse(texts), strict=True):
        assert list(zip(*runs)) == all_runs(text.split())
        assert collapsed == without_repetitions(text.split())


def test_very_long_texts():
    unlike = " ".join(str(i) for i in range(200_000))
    phrase = " ".join(str(i) for i in range(30_000))
    texts = ["so " * 300_000, unlike, " ".join([phrase] * 5)]
    runs = [list(zip(*runs)) for *runs, _ in word_runs.collapse(texts)]
    assert runs == [[(0, 300_000, 1)], [], [(0, 150_000, 30_000)]]


def test_documents(spark):
    rows = documents() + [(100 + i, text) for i, text in enumerate(stuttering_texts(50))]
    rows += rows[-1:]
    got = word_runs.without_runs(frame(spark, rows)).collect()
    texts = dict(rows)
    assert sorted(row.doc_id for row in got) == sorted(i for i, _ in rows)
    for row in got:
        words = (texts[row.doc_id] or "").split()
        assert ([tuple(x) for x in row.runs], row.collapsed) == (all_runs(words), without_repetitions(words))
    assert word_runs.without_runs(frame(spark, rows).limit(0)).count() == 0
