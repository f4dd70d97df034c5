"""Hashes of words and word shingles, computed for whole batches of texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK_BYTES = 2_000_000

_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 2**64)
_WORD_STEP = np.uint64(0xD6E8FEB86659FD93)
#: Word separators: space and the control characters from tab to carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < length:
        _powers, _inverses = (np.concatenate((np.ones(1, np.uint64), np.cumprod(np.full(length, step, np.uint64))))
                              for step in (_STEP, _STEP_INVERSE))
    return _powers, _inverses


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def blocks(texts: list[str | None], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of consecutive texts as UTF-8 (null: empty), each run about ``limit`` bytes or one text."""
    first, run, size = 0, [], 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        if run and size + len(data) > limit:
            yield first, run
            first, run, size = i, [], 0
        run.append(data)
        size += len(data)
    if run:
        yield first, run


def word_hashes(run: list[bytes], places: bool = False) -> tuple[np.ndarray, ...]:
    """Hash of every word in the texts, and where each text's words begin (one more entry than texts).

    With ``places``, also the words' first bytes and the bytes after them, in the texts joined by a space.
    """
    data = np.frombuffer(b" ".join(run) + b" ", np.uint8)
    space = SPACES[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    begin, end = edges[::2], edges[1::2]
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=sums[1:])
    texts = np.cumsum([0] + [len(x) + 1 for x in run])
    found = mixed((sums[end] - sums[begin]) * inverses[begin]), np.searchsorted(begin, texts)
    return (*found, begin, end) if places else found


def shingle_hashes(run: list[bytes], words: int) -> Iterator[np.ndarray]:
    """For each text, the hashes of its shingles of ``words`` words in order.

    A text with fewer words has one shingle, its whole word sequence; a text without
    words has none.
    """
    hashes, first = word_hashes(run)
    joined = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for i in range(words):
        joined = joined * _WORD_STEP + hashes[i : i + len(joined)]
    joined = mixed(joined)
    for begin, end in zip(first[:-1], first[1:]):
        if end - begin >= words:
            yield joined[begin : end - words + 1]
        elif end > begin:
            whole = np.zeros(1, np.uint64)
            for h in hashes[begin:end]:
                whole = whole * _WORD_STEP + h
            yield mixed(whole + np.uint64(end - begin))
        else:
            yield np.zeros(0, np.uint64)
