"""BPE encoding that encodes each repeated stretch of text once, and decoding.

Texts are cut into content-defined chunks: a chunk ends before white space where a
rolling hash of the words before it ends in zeros, so copies of a passage are cut alike
wherever they stand. Each task encodes a chunk once and keeps the result. Within a new
chunk the same is done with its words.

Where two pieces meet, a tokenizer may decide otherwise than for each piece alone. Each
kind of join (the characters on both sides) is therefore tried on the pieces themselves:
if encoding them together differs, the pieces are joined and encoded anew, and the join
with the next piece is tried again, until all agree.

Added tokens may take in the white space beside them or contain some, so what a join does
depends on more than these characters. Tokenizers with such tokens encode whole texts.

The result equals the tokenizer's own ``encode`` of the whole text. Null texts count as
empty and have no tokens. The kept results are bounded, whatever the input's size.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .hashing import word_hashes

CHUNK_WORDS = 128
#: Texts encoded or decoded at a time.
RUN = 200
KEPT_CHUNKS = 4_000
KEPT_WORDS = 120_000
_PIECES = re.compile(r"[ \n\t\r]*[^ \n\t\r]+|[ \n\t\r]+$")


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def join_code(data: np.ndarray, end: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """The bytes around one white space character in 24 bits: last byte before, the space, first character after."""
    second = np.where(data[begin] < 128, 0, data[np.minimum(begin + 1, len(data) - 1)] & 127)
    return data[end - 1] << 16 | data[begin] << 8 | (data[begin - 1] == 32) << 7 | second


class Encoder:
    """Encodes texts with one tokenizer, keeping what it has encoded."""

    def __init__(self, tokenizer, chunk_words: int = CHUNK_WORDS) -> None:
        self.tokenizer, self.chunk_words = tokenizer, chunk_words
        self.whole = any(x.lstrip or x.rstrip or re.search(r"\s", x.content) for x in tokenizer.get_added_tokens_decoder().values())
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}
        self.joins: dict[tuple[str, str], bool] = {}
        self.agreed = np.zeros(2**24, bool)  # the same by ``join_code``, to look up all joins of a text at once

    def plain(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32).tobytes()

    def learn_words(self, pieces: set[str]) -> None:
        if len(self.words) > KEPT_WORDS:  # keep those that still occur for another round
            self.older, self.words = self.words, {}
        unseen = pieces.difference(self.words)
        new = unseen.difference(self.older)
        self.words.update((piece, self.older[piece]) for piece in unseen - new)
        new = list(new)
        for piece, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.words[piece] = array("i", found.ids).tobytes()

    def agrees(self, left: str, right: str) -> bool:
        """Whether both encode alike together and apart; tried once for each kind of join."""
        kind = left[-1:], right[:2]
        if kind not in self.joins:
            self.joins[kind] = self.plain(left + right) == self.plain(left) + self.plain(right)
            if right[:1].isspace() and not right[1:2].isspace():
                data = np.frombuffer((left[-1:] + right[:2]).encode("utf-8", "surrogatepass") + b"\0", np.uint8).astype(np.int32)
                at = len(left[-1:].encode("utf-8", "surrogatepass"))
                self.agreed[join_code(data, np.array([at]), np.array([at + 1]))] = self.joins[kind]
        return self.joins[kind]

    def joined(self, pieces: list[str]) -> list[str]:
        """The pieces, those that don't agree with their neighbour put together."""
        out = pieces[:1]
        for piece in pieces[1:]:
            if self.agrees(out[-1], piece):
                out.append(piece)
            else:
                out[-1] += piece
        return out

    def cut(self, text: str) -> list[list[str]]:
        """The text's pieces by chunk. A chunk ends where the hash of the word before says so."""
        pieces = _PIECES.findall(text)
        data = text.encode("utf-8", "surrogatepass")
        hashes, _, begin, end = word_hashes([data], places=True)
        data = np.frombuffer(data + b"\0", np.uint8).astype(np.int32)
        one_space = begin[1:] - end[:-1] == 1
        if len(hashes) != len(pieces) or not (one_space & self.agreed[join_code(data, end[:-1], begin[1:])]).all():
            pieces = self.joined(pieces)
            if len(hashes) != len(pieces):
                return [pieces]
        edges = [0, *(np.flatnonzero(hashes % np.uint64(self.chunk_words) == 0) + 1).tolist(), len(pieces)]
        return [pieces[a:b] for a, b in zip(edges, edges[1:]) if a < b]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text."""
        if self.whole:
            return [np.frombuffer(self.plain(text or ""), np.int32) for text in texts]
        if len(self.chunks) > KEPT_CHUNKS:
            self.chunks.clear()
        new, cut = {}, []
        for text in texts:
            cut.append(chunks := [])
            for pieces in self.cut(text or ""):
                chunks.append(chunk := "".join(pieces))
                if chunk not in self.chunks:
                    new[chunk] = pieces
        self.learn_words(set(chain.from_iterable(new.values())))
        self.chunks.update((chunk, b"".join(map(self.words.__getitem__, pieces))) for chunk, pieces in new.items())
        return [np.frombuffer(b"".join(map(self.chunks.__getitem__, chunks)), np.int32) for chunks in cut]


def encode_texts(docs: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of its texts in a further column (replacing one of that name)."""
    state: dict[str, Encoder] = {}

    @F.pandas_udf("array<int>")
    def encoded(texts: pd.Series) -> pd.Series:
        if not state:
            state["encoder"] = Encoder(load_tokenizer(tokenizer_path))
        out: list[np.ndarray] = []
        for first in range(0, len(texts), RUN):
            out += state["encoder"].encode(texts.iloc[first : first + RUN].tolist())
        return pd.Series(out, dtype=object)

    return docs.withColumn(ids, encoded(text))


def decode_ids(docs: DataFrame, tokenizer_path: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the text that its token ids stand for in a further column (replacing one of that name)."""

    docs = docs.drop(decoded)

    # Not a column function: Spark would put it beside the encoding and encode twice.
    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in batches:
            for first in range(0, len(batch), RUN):
                part = batch.iloc[first : first + RUN].copy()
                found = [[] if x is None else x.tolist() for x in part[ids]]
                part[decoded] = tokenizer.decode_batch(found, skip_special_tokens=False)
                yield part

    return docs.mapInPandas(texts, StructType([*docs.schema, StructField(decoded, StringType())]))
