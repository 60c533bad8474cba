"""Numbering and ranking over a total order without moving all rows to one task.

An unpartitioned window (``row_number() over (order by ...)``) sorts the
whole input in a single task. Here the rows are range-partitioned on the
sort key and sorted within each partition; that layout is checkpointed to
the shared folder so that positions stay fixed if a task is retried. What
stands before each partition is summed up in a table with one row per
partition, which is joined back to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.session import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id = partition index << 33 | position in partition


def _sorted_parts(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    """Rows range-partitioned and sorted on ``order``, fixed in the shared folder, with their partition ``_pid``."""
    shared_dir(df.sparkSession)  # checkpoints go to the shared folder
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    return laid_out.withColumn("_pid", F.spark_partition_id())


def _with_offset(parts: DataFrame, amount: Column) -> DataFrame:
    """Add ``_offset``: the total ``amount`` of all earlier partitions. The joined table has one row per partition."""
    totals = parts.groupBy("_pid").agg(amount.alias("_amount"))
    earlier = totals.select(F.col("_pid").alias("_before"), "_amount")
    summed = totals.select("_pid").join(earlier, F.col("_before") < F.col("_pid"), "left").groupBy("_pid")
    offsets = summed.agg(F.coalesce(F.sum("_amount"), F.lit(0)).cast("long").alias("_offset"))
    return parts.join(F.broadcast(offsets), "_pid")


def global_row_number(
    df: DataFrame, order: list[Column], name: str = "row_number", partitions: int | None = None
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    Rows that tie on ``order`` get distinct, arbitrary consecutive numbers.
    """
    parts = _sorted_parts(df, order, partitions).withColumn("_pos", F.monotonically_increasing_id())
    position = F.col("_pos") - F.shiftleft(F.col("_pid").cast("long"), _LOCAL_BITS)
    return _with_offset(parts, F.count("*")).select(*df.columns, (F.col("_offset") + position + 1).cast("long").alias(name))


def rank_by(
    df: DataFrame, value: str, name: str = "rank", descending: bool = True, partitions: int | None = None
) -> DataFrame:
    """Add ``name``: 1 + the number of rows with a strictly better ``value``.

    Equal values share a rank and the next rank is skipped (1, 1, 3). Nulls
    rank after every value and share one rank. Only the distinct values are
    ordered, each with its number of rows, so a value that many rows share
    never gathers them in one task.
    """
    key = F.col("_value").desc_nulls_last() if descending else F.col("_value").asc_nulls_last()
    values = df.groupBy(F.col(value).alias("_value")).agg(F.count("*").alias("_rows"))
    parts = _with_offset(_sorted_parts(values, [key], partitions), F.sum("_rows"))
    better = Window.partitionBy("_pid").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    ranks = parts.select("_value", (F.col("_offset") + F.coalesce(F.sum("_rows").over(better), F.lit(0)) + 1).cast("long").alias(name))
    return df.join(ranks, df[value].eqNullSafe(ranks["_value"])).drop("_value")
