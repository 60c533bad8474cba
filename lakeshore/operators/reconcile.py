"""Comparison of two versions of a table, row by row, in one shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def differing_rows(before: DataFrame, after: DataFrame, key: str, amount: str, compared: dict[str, Column], tasks: int | None = None) -> DataFrame:
    """Keys that the two tables hold differently: rows and exact ``amount`` on each side, and ``state``.

    ``state`` is missing (no row after), added (none before), repeated (not
    equally many rows) or changed (one row each, different in a ``compared``
    value; null equals null). Keys with equal rows are absent. The rows are
    dealt by key to ``tasks`` tasks (Spark's number of shuffle partitions
    unless given) and summed up there: to do that before they are moved would
    sort all rows that a task has joined, though hardly any share a key.
    """
    values = F.struct(*[value.alias(name) for name, value in compared.items()])
    rows = before.select(key, F.col(amount).alias("_amount"), values.alias("_values"), F.lit(True).alias("_old")).unionByName(
        after.select(key, F.col(amount).alias("_amount"), values.alias("_values"), F.lit(False).alias("_old"))
    )
    old, new = F.col("_old"), ~F.col("_old")
    tasks = tasks or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = rows.repartition(tasks, key).groupBy(key).agg(
        F.count_if(old).alias("rows_before"),
        F.count_if(new).alias("rows_after"),
        F.sum(F.when(old, F.col("_amount"))).cast("decimal(20,2)").alias("amount_before"),
        F.sum(F.when(new, F.col("_amount"))).cast("decimal(20,2)").alias("amount_after"),
        F.max(F.when(old, F.col("_values"))).alias("_was"),
        F.max(F.when(new, F.col("_values"))).alias("_is"),
    )
    state = (
        F.when(F.col("rows_after") == 0, "missing")
        .when(F.col("rows_before") == 0, "added")
        .when(F.col("rows_before") != F.col("rows_after"), "repeated")
        .when((F.col("rows_before") == 1) & ~F.col("_was").eqNullSafe(F.col("_is")), "changed")
    )
    return found.withColumn("state", state).where(F.col("state").isNotNull()).drop("_was", "_is")
