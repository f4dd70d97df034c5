"""Shuffled shards of equally many rows, for data that no single machine can shuffle.

The first pass scatters the rows over buckets by a seeded hash, so many that each fits
into a task's memory. The second pass shuffles each bucket there (Spark's ``shuffle`` is a
Fisher-Yates shuffle) and writes it. The buckets one after another are a random order of
all rows, and the shards are its consecutive slices: their row counts differ by one at
most, and a bucket is written to few files.

A bucket is one partition and one task. A lost task is repeated alone: which rows a
bucket holds, and where its slice begins, follows from ids and texts.

Null ids and texts are allowed. Rows that repeat both share a bucket and are all kept.
With fewer rows than shards, the last shards stay empty; an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import new_location
from .storage import stored

#: Bytes of text in a bucket. A task needs about six times as much memory.
BUCKET_BYTES = 32_000_000
#: Buckets whose sizes are added up in one task.
_RANGE = 4096


def _beginnings(sizes: DataFrame) -> DataFrame:
    """(bucket, begins): how many rows the buckets before each one hold, of (bucket, n)."""
    sizes = sizes.withColumn("range", F.expr(f"bucket div {_RANGE}"))
    before = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = sizes.groupBy("range").agg(F.sum("n").alias("n"))
    ranges = ranges.select("range", before(Window.orderBy("range")).alias("earlier"))
    within = before(Window.partitionBy("range").orderBy("bucket"))
    return sizes.join(ranges, "range").select("bucket", (F.col("earlier") + within).alias("begins"))


def write_shards(docs: DataFrame, shards: int, seed: int = 42, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Store the documents (doc_id, text, ...) in ``shards`` folders, in random order, and read them back.

    Returns (shard, slot, record): the shard from 0, the row's place in it from 0 without
    gaps, and the row as it came, whatever its columns are called.
    """
    spark = docs.sparkSession
    total, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    buckets = size // bucket_bytes + 1
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(buckets)).cast("int").alias("bucket")
    begins = stored(_beginnings(docs.groupBy(bucket).agg(F.count("*").alias("n"))), "bucket-beginnings")

    # Sorted first, so that a seed gives the same order every time.
    scattered = (docs.select(bucket, F.struct("*").alias("record")).repartitionById(buckets, F.col("bucket"))
                 .sortWithinPartitions("record.doc_id", "record.text"))
    shuffled = (scattered.groupBy("bucket").agg(F.collect_list("record").alias("records"))
                .join(begins, "bucket").select("begins", F.posexplode(F.shuffle("records", seed))))

    # The first ``longer`` shards hold one row more than the others.
    least, longer = divmod(total, shards)
    at = F.col("begins") + F.col("pos")
    past = at - longer * (least + 1)
    place = lambda early, late: F.when(past < 0, early).otherwise(late)
    shuffled = shuffled.select(
        place(F.floor(at / (least + 1)), longer + F.floor(past / max(least, 1))).cast("int").alias("shard"),
        place(at % (least + 1), past % max(least, 1)).cast("long").alias("slot"), F.col("col").alias("record"))
    path = new_location(spark, "llm/shards")
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return spark.read.schema(shuffled.schema).parquet(path).select("shard", "slot", "record")
