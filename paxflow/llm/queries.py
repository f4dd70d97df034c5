"""The operators applied to whole tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (bpe, conversation_tree, decontamination, language_id, line_dedup, maxent_lm, repeated_passages, sharding,
               simhash, toxicity, word_runs)
from .storage import stored


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def remainder(modulus: int):
    """Column: crc32 of the document id as text, modulo ``modulus``; it splits training from held-out rows."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once strings of 400 bytes that occur again are removed."""
    found = repeated_passages.without_repeats(read(spark, sf_dir, "documents"), length=400)
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read(spark, sf_dir, "documents")
    model = language_id.train(docs.where(remainder(4) != 2).select("text", "lang"))
    held_out = (remainder(4) == 2).alias("held_out")
    return language_id.classify(docs.select("doc_id", held_out, "text"), model)


def toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """Learned from four fifths of the labelled documents."""
    labels = read(spark, sf_dir, "labels").select("doc_id", "toxic").where(remainder(5) != 0)
    return toxicity.train_on_different(toxicity.labelled_texts(read(spark, sf_dir, "documents"), labels))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    scored = toxicity.score(read(spark, sf_dir, "documents"), toxicity_model(spark, sf_dir))
    return scored.select("doc_id", (remainder(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), *toxicity.FEATURES)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that documents contain, by five-word shingles."""
    return decontamination.find_items(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document under a model trained on six sevenths of them."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    model = maxent_lm.train(docs.where(remainder(7) != 2))
    return maxent_lm.score(docs, model).select(
        "doc_id", (remainder(7) == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def near_duplicate_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Numbers of the lines of every document that nearly repeat an earlier line of any document."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    removed = line_dedup.removed_by_document(docs)
    docs = docs.select("doc_id", F.size(F.split(F.coalesce("text", F.lit("")), "\n")).alias("n_lines"))
    removed_lines = F.coalesce("removed_lines", F.array().cast("array<int>"))
    return docs.join(removed, "doc_id", "left").select(
        "doc_id", "n_lines", F.size(removed_lines).alias("n_removed"), removed_lines.alias("removed_lines"))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    encoded = stored(bpe.encode_texts(docs, word_tokenizer()).select("doc_id", "token_ids"), "token-ids")
    decoded = bpe.decode_ids(encoded, word_tokenizer())
    return stored(decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256")), "token-digests")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and the component of documents it is near to."""
    found = simhash.near_duplicates(read(spark, sf_dir, "documents"), words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_phrases(docs: DataFrame) -> DataFrame:
    """How often documents repeat a phrase at once: all runs, the strongest one, and the text without repetitions.

    The strongest run holds its phrase most often; the earliest and then the shortest phrase wins a tie.
    """
    found = word_runs.without_runs(docs)
    stronger = lambda a, b: F.coalesce(  # compares length / period without rounding
        *[F.when(x < y, -1).when(x > y, 1) for x, y in (
            (b.length * a.period, a.length * b.period), (a.start, b.start), (a.period, b.period))], F.lit(0))
    line = lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n"))
    found = found.withColumn("top", F.get(F.array_sort("runs", stronger), F.lit(0)))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document lies in 40 shuffled shards of equally many documents."""
    written = sharding.write_shards(read(spark, sf_dir, "documents").select("doc_id", "text"), shards=40)
    text = F.coalesce("record.text", F.lit(""))
    return written.select(
        "record.doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def shared_openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every sequence of turns that conversations begin with, and what sharing it saves."""
    nodes, ends = conversation_tree.grow(turns, conversations)
    return nodes.join(conversation_tree.joined_ids_sha256(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_words").alias("saved_tokens"), F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
