"""Made-up documents for the tests, odd rows included."""

import random

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so") for b in ("ba", "den", "fir", "gul", "nop", "sty", "wem", "zar")]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(n: int = 40, seed: int = 1) -> list[tuple]:
    """(doc_id, text) with copies, near copies, shared passages, nulls and blanks."""
    rng = random.Random(seed)
    passage = sentence(rng, 90)
    texts = [None, "", "  \n\t ", "one", "Two words", passage, passage, "ab" * 700, "é" * 300 + passage]
    while len(texts) < n:
        kind = rng.random()
        if kind < 0.2:
            texts.append(rng.choice(texts))
        elif kind < 0.5:
            texts.append("\n".join((sentence(rng, 20), passage[rng.randrange(200) :], sentence(rng, 30))))
        elif kind < 0.7 and texts[-1]:
            words = texts[-1].split(" ")
            words[rng.randrange(len(words))] = rng.choice(WORDS)
            texts.append(" ".join(words))
        else:
            texts.append("\n".join(sentence(rng, rng.randrange(1, 40)) for _ in range(5)))
    return list(enumerate(texts))


def frame(spark, rows, parts: int = 3):
    """With a column that operators might use a name of."""
    rows = [(i, text, "x") for i, text in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(parts)
