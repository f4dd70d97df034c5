"""Language identification by compression.

For each language, sample texts form a raw-content dictionary for zstandard. A text is
compressed in blocks with each dictionary; its language is the one with the smallest
result, as its words and syllables occur there. If another language comes close, the
result counts as uncertain (``accepted`` is false), with ``score`` telling how clear it is.

Texts are compared by their distinct words in lower case, so repetition and marks have no
weight. Null texts and texts without letters are ``und`` with score 0; digits and number signs such
as fractions are no letters. Ties go to the
language with more training texts. Rows without text or language are not learned from.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .names import unused_name

UNKNOWN = "und"
#: The dictionaries are made from so many texts of each language at most.
SAMPLE_TEXTS = 300
DICTIONARY_BYTES = 110_000
BLOCK_BYTES = 1024
LEAST_SCORE = 0.6
_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    """The different words in lower case, in order of appearance."""
    found = dict.fromkeys(_WORD.findall((text or "").lower()))
    if not all(map(str.isalpha, found)):  # the pattern lets number signs such as fractions through
        found = dict.fromkeys(word for x in found for word in "".join(c if c.isalpha() else " " for c in x).split())
    return list(found)


def joined(words: list[str]) -> bytes:
    return f" {' '.join(words)} ".encode("utf-8", "surrogatepass") if words else b""


def excerpt(text: str, size: int) -> bytes:
    """About ``size`` bytes of the text's words at most, taken evenly from all of it."""
    words = words_of(text)
    return joined(words[:: -(-len(joined(words)) // size) or 1])


@dataclass
class LanguageModel:
    """A dictionary for each language, the most common language first."""

    dictionaries: dict[str, bytes]
    least_score: float = LEAST_SCORE

    def compressors(self) -> dict[str, zstandard.ZstdCompressor]:
        made = {}
        for lang, content in self.dictionaries.items():
            parameters = zstandard.ZstdCompressionParameters.from_level(
                3, source_size=BLOCK_BYTES, dict_size=len(content), min_match=3, strategy=zstandard.STRATEGY_LAZY2,
                write_content_size=False, write_checksum=False, write_dict_id=False)
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=parameters)
            made[lang] = zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
        return made


def train(labelled: DataFrame, texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Dictionaries from up to ``texts`` different texts of each language of (text, lang), chosen by hash.

    Hashes are ranked first, so only chosen texts are cut up, where they are, and their excerpts sent.
    All tasks get the chosen hashes: at most ``texts`` for each language.
    """
    labelled = labelled.where("lang is not null and text is not null")
    labelled = labelled.select("lang", "text", F.xxhash64("text").alias("hash"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    chosen = labelled.select("lang", "hash").distinct().withColumn("rank", rank).where(F.col("rank") <= texts)
    chosen = chosen.withColumn("n", F.count("*").over(Window.partitionBy("lang")))

    @F.pandas_udf("binary")
    def excerpts(texts: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series([excerpt(x, 2 * DICTIONARY_BYTES // k) for x, k in zip(texts, n)], dtype=object)

    sample = labelled.join(F.broadcast(chosen), ["lang", "hash"]).select("lang", "hash", excerpts("text", "n").alias("words")).distinct()
    counts = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    by_lang: dict[str, list[bytes]] = {x: [] for x in sorted(counts, key=lambda x: (-counts[x], x))}
    for row in sample.orderBy("lang", "hash", "words").collect():  # at most two dictionaries' size for each language
        by_lang[row.lang].append(bytes(row.words))
    return LanguageModel({lang: b"".join(found)[:DICTIONARY_BYTES] for lang, found in by_lang.items() if any(found)})


def classify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``lang_pred``, ``score`` and ``accepted``."""
    result = "lang_pred string, score double, accepted boolean"
    names = [x.split()[0] for x in result.split(", ")]

    def best(data: bytes, compressors: dict) -> tuple[str, float]:
        if not data or not compressors:
            return UNKNOWN, 0.0
        blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        sizes = {lang: sum(len(c.compress(b)) for b in blocks) for lang, c in compressors.items()}
        lang = min(sizes, key=sizes.get)
        scale = 1 + sizes[lang] / 200
        return lang, 1 / sum(math.exp((sizes[lang] - x) / scale) for x in sizes.values())

    @F.pandas_udf(result)
    def languages(texts: pd.Series) -> pd.DataFrame:
        if "made" not in state:
            state["made"] = model.compressors()
        found = [best(joined(words_of(x)), state["made"]) for x in texts]
        return pd.DataFrame([(lang, score, score >= model.least_score) for lang, score in found], columns=names)

    state: dict = {}
    found = unused_name(docs, "found")
    return docs.withColumn(found, languages(text)).select(*[c for c in docs.columns if c not in (text, *names)], f"{found}.*")
