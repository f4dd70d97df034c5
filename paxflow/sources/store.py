"""Where jobs write: stored tables under the cluster's shared checkpoint folder.

The root is the session's ``spark.checkpoint.dir``. Only on a local master with no
setting is a fresh temporary folder used (and recorded in the session), as in
tests. Every write goes to a new location, so a job never overwrites a table that
its own plan reads.

A ``Store`` holds the tables that outlive a job: flights, forecasts, alerts and models.
``spark.paxflow.store`` names its folder; later jobs then find what earlier ones stored.
Without it every job starts with a store of its own, on top of the given tables.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHECKPOINT_CONF = "spark.checkpoint.dir"
STORE_CONF = "spark.paxflow.store"


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for stored tables")
        root = tempfile.mkdtemp(prefix="paxflow-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_location(spark: SparkSession, table: str) -> str:
    """A fresh folder for one version of ``table``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/paxflow/{table}/v{stamp}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> str:
    """Write ``df``; with ``partition_by``, the rows of a folder come together first, so it gets few files.

    Spark splits a folder's rows over several tasks where they are many.
    """
    if partition_by:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_new_version(spark: SparkSession, df: DataFrame, table: str,
                      partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new location and return the stored table read back."""
    path = write_table(df, new_location(spark, table), partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a stored table without rewriting what is there."""
    write_table(df, path, partition_by, mode="append")


class StoredTable:
    """A table whose rows are replaced, added or removed by key, such as by site and zone.

    Each write goes to a folder of its own, its part. Only then is a line for every key that
    it concerns added to the table's log, in one file: readers see the whole write or nothing
    of it, and a failed one leaves no trace. Other keys' files stay as they are. The log
    tells which parts hold a key's rows: those since it was last replaced.

    ``before`` holds the rows from before the first write. They are read where they are and
    count until their key is replaced. One job at a time may write to a table. Keys are
    never null.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: list[str], before: DataFrame | None = None):
        self.spark, self.path, self.schema, self.keys, self.before = spark, path, schema, keys, before
        key_fields = [schema[k] for k in keys]
        self.log_schema = StructType(key_fields).add("write_no", "long").add("part", "string").add("replaces", "boolean")

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.log_schema).parquet(f"{self.path}/log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.log_schema)

    def _last_replaced(self) -> DataFrame:
        return self._log().where("replaces").groupBy(*self.keys).agg(F.max("write_no").alias("_since"))

    def _live(self) -> DataFrame:
        live = self._log().join(self._last_replaced(), self.keys, "left").where("part is not null and write_no >= coalesce(_since, 0)")
        return live.select(*self.keys, F.col("part").alias("_part")).distinct()

    def stored_keys(self) -> DataFrame:
        """Keys that were written and not cleared since, also those written without rows."""
        return self._live().select(*self.keys).distinct()

    def current(self) -> DataFrame:
        """The rows as they are now; later writes don't change them."""
        last, live = self._last_replaced(), self._live()
        parts = [row[0] for row in live.select("_part").distinct().collect()]
        rows = self.spark.createDataFrame([], self.schema)
        if parts:
            rows = (self.spark.read.schema(StructType([*self.schema.fields]).add("_part", "string"))
                    .option("basePath", f"{self.path}/rows").parquet(*[f"{self.path}/rows/_part={part}" for part in parts])
                    .join(live, [*self.keys, "_part"], "left_semi").select(*self.schema.names))
        if self.before is not None:
            rows = self.before.select(*self.schema.names).join(last, self.keys, "left_anti").unionByName(rows)
        return rows

    def _record(self, keys: DataFrame, part: str | None, replaces: bool) -> None:
        last = self._log().agg(F.max("write_no")).first()[0] or 0
        keys.select(*self.keys).distinct().withColumns({
            "write_no": F.lit(last + 1).cast("long"), "part": F.lit(part).cast("string"), "replaces": F.lit(replaces),
        }).coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def _write(self, rows: DataFrame) -> tuple[str, DataFrame]:
        part = uuid.uuid4().hex
        path = write_table(rows.select(*self.schema.names), f"{self.path}/rows/_part={part}", self.keys)
        return part, self.spark.read.schema(self.schema).parquet(path)

    def append(self, rows: DataFrame) -> None:
        """Add rows, without touching those that are stored."""
        part, written = self._write(rows)
        self._record(written, part, replaces=False)

    def replace(self, rows: DataFrame, also: DataFrame | None = None) -> None:
        """Replace the rows of every key in ``rows``. The keys in ``also`` lose theirs even if ``rows`` has none for them."""
        part, written = self._write(rows)
        keys = written.select(*self.keys)
        self._record(keys if also is None else keys.union(also.select(*self.keys)), part, replaces=True)

    def clear(self, keys: DataFrame) -> None:
        """Remove all rows of the given keys."""
        self._record(keys, None, replaces=True)


class Store:
    """The folder of the tables that outlive a job."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or spark.conf.get(STORE_CONF, None) or new_location(spark, "store")

    def table(self, name: str, before: DataFrame, keys: list[str]) -> StoredTable:
        """The table ``name``, which holds the rows of ``before`` until they are replaced."""
        return StoredTable(self.spark, f"{self.path}/{name}", before.schema, keys, before)

    def new_table(self, name: str, schema: StructType, keys: list[str]) -> StoredTable:
        """The table ``name``, which is empty before its first write."""
        return StoredTable(self.spark, f"{self.path}/{name}", schema, keys)
