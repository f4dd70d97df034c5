"""Numbering the rows of groups that may be too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, keys: list[str], block: Column, order: list[Column], out: str) -> DataFrame:
    """Add ``out``: each row's number, from 1, among those with the same ``keys`` in ``order``.

    ``block`` never falls along ``order``. Rows are sorted and numbered within a block only;
    the sizes of a group's earlier blocks, a small table, are added.
    """
    d = df.withColumn("_block", block)
    parts = [*keys, "_block"]
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = d.groupBy(*parts).agg(F.count(F.lit(1)).alias("_n")).select(
        *[F.col(c).alias(f"_of_{c}") for c in parts], F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_earlier"))
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in parts]
    # Without the repartition, Spark would leave groups together that an earlier join brought together.
    within = Window.partitionBy(*parts).orderBy(*order)
    return d.join(offsets, same).repartition(*parts).withColumn(
        out, F.col("_earlier") + F.row_number().over(within)).select(*df.columns, out)
