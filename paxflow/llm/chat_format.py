"""Chat formatting with a loss mask that follows the tokens.

A conversation is rendered whole, encoded once with character offsets, and its loss mask
found by intersecting the sorted spans of the learned turns with the token spans.

Every turn becomes ``[INST]role[/INST]text</s>``. These three control strings are tokens
of their own, so no token spans a boundary. Where a role or text holds one of them, a
backslash after its first character breaks it; backslashes are doubled, so ``unescape``
gives the text back.

Null roles and texts count as empty. Turns are ordered by turn number (null first), and
equal numbers by role and text, so repeated rows are repeated turns. A conversation whose learned turns are
all empty has an empty mask. Further columns of the input are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEAD, BODY, END = "[INST]", "[/INST]", "</s>"
_TURN = re.compile(r"\[INST\](.*?)\[/INST\](.*?)</s>", re.S)

SCHEMA = ("conv_id long, formatted string, token_ids array<int>, loss_tokens array<array<int>>, "
          "loss_spans array<array<int>>")


def escape(text: str) -> str:
    text = text.replace("\\", "\\\\")
    for control in (HEAD, BODY, END):
        text = text.replace(control, f"{control[0]}\\{control[1:]}")
    return text


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def render(turns: list[tuple[str, str]], learned: str) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and the spans of the texts whose role is ``learned``."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{HEAD}{escape(role)}{BODY}", escape(text)
        if role == learned and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def turns_of(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts read back from a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def tokens_within(spans: list[tuple[int, int]], begins: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """For each span, the range of tokens that lie in it. Both lists are sorted."""
    if not spans:
        return []
    begin, end = np.array(spans).T
    return list(zip(np.searchsorted(ends, begin, "right").tolist(), np.searchsorted(begins, end, "left").tolist()))


def load_tokenizer(path: str):
    """The tokenizer at ``path`` with the control strings as tokens of their own."""
    from tokenizers import AddedToken, Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    tokenizer.add_tokens([AddedToken(x, normalized=False, special=False) for x in (HEAD, BODY, END)])
    return tokenizer


def format_conversations(conversations: DataFrame, tokenizer_path: str, learned: str = "assistant") -> DataFrame:
    """One row for each conversation of (conv_id, turn, role, text).

    ``loss_tokens`` holds the ranges [begin, end) of tokens to learn, and ``loss_spans``
    the characters of ``formatted`` that these tokens cover.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    whole = (conversations.select("conv_id", F.struct("turn", text("role"), text("text")).alias("turn"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
             .select("conv_id", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts")))

    def formatted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.iloc[first : first + 500]
                rendered = [render(list(zip(r, t)), learned) for r, t in zip(part["roles"], part["texts"])]
                rows = []
                for encoding, (text, spans) in zip(
                        tokenizer.encode_batch([x for x, _ in rendered], add_special_tokens=False), rendered):
                    begins, ends = np.array(encoding.offsets, np.int64).reshape(-1, 2).T
                    ranges = tokens_within(spans, begins, ends)
                    covered = [[int(begins[a]), int(ends[b - 1])] for a, b in ranges]
                    rows.append((text, encoding.ids, [list(x) for x in ranges], covered))
                out = pd.DataFrame(rows, columns=["formatted", "token_ids", "loss_tokens", "loss_spans"])
                out.insert(0, "conv_id", part["conv_id"].to_numpy())
                yield out

    return whole.mapInPandas(formatted, SCHEMA)
