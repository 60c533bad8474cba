"""Order intake, revenue history, warehouse comparison and CSV batches, on given tables and on rows made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeshore import jobs
from lakeshore.operators.reconcile import differing_rows
from lakeshore.plans import revenue, warehouse


def test_backfilled_days_equal_the_daily_summary_and_stay(spark, small_dir, scratch):
    days = ["2024-03-01", "2024-03-02", "2024-03-05"]
    revenue.revenue_backfill(spark, small_dir, days[1], days[1], scratch + "/h")
    spark.read.parquet(scratch + "/h").withColumn("order_count", F.lit(-1).cast("long")).write.partitionBy("as_of_date").parquet(scratch + "/changed")
    changed = revenue.revenue_backfill(spark, small_dir, days[0], days[2], scratch + "/changed")
    assert {r.order_count for r in changed.where(F.col("as_of_date") == days[1]).collect()} == {-1}
    assert changed.select("as_of_date").distinct().count() == 5
    again = revenue.revenue_backfill(spark, small_dir, days[0], days[2], scratch + "/changed")
    assert again.count() == changed.count()
    for day in (days[0], days[2]):
        daily = revenue.revenue_by_category(spark, small_dir, day).select(again.columns)
        kept = again.where(F.col("as_of_date") == day)
        assert kept.exceptAll(daily).count() == 0 and kept.count() == daily.count() > 0


def test_every_kind_of_difference_is_named(spark):
    schema = "id long, amount decimal(10,2), status string"
    old = [(1, 5, "a"), (2, 5, "a"), (3, 5, "a"), (4, None, "a"), (5, 5, None), (6, 5, "a"), (6, 5, "a"), (None, 1, "a")]
    new = [(1, 5, "a"), (2, 5, "A"), (3, 5, "a"), (3, 5, "a"), (4, None, "a"), (5, 5, None), (7, 5, "a"), (None, 1, "a")]
    before, after = (spark.createDataFrame([(i, None if a is None else Decimal(a), s) for i, a, s in rows], schema) for rows in (old, new))
    found = differing_rows(before, after, "id", "amount", {"amount": F.col("amount"), "status": F.col("status")}).collect()
    assert {(r.id, r.state, r.rows_before, r.rows_after, r.amount_before, r.amount_after) for r in found} == {
        (2, "changed", 1, 1, 5, 5), (3, "repeated", 1, 2, 5, 10), (6, "missing", 2, 0, 10, None), (7, "added", 0, 1, None, 5),
    }


def test_rows_are_moved_before_they_are_sorted_by_key(spark, capsys):
    table = spark.createDataFrame([(1, 5, "new"), (2, 7, "sent")], "id long, amount int, status string")
    found = differing_rows(table, table.where("id = 1"), "id", "amount", {"status": F.col("status")}, tasks=3)
    found.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Aggregate" in plan
    assert "Aggregate" not in plan.partition("Exchange")[2] and "Sort" not in plan.partition("Exchange")[2]
    assert [(r.id, r.state) for r in found.collect()] == [(2, "missing")]


def test_incomplete_orders_are_set_aside_with_their_count(spark, small_dir, scratch):
    jobs.star_refresh(spark, small_dir, star_dir=scratch + "/star")
    snap, _ = jobs.latest_star(spark, scratch + "/star")
    rows = jobs.enriched(spark, small_dir)
    incomplete = rows.where("customer_name IS NULL OR country IS NULL OR product_name IS NULL OR category IS NULL")
    aside = spark.read.parquet(f"{snap}/set_aside/rows/complete=false")
    assert aside.exceptAll(incomplete).count() == 0 and aside.count() == incomplete.count() > 0
    assert spark.read.parquet(f"{snap}/set_aside/count").first()[0] == aside.count()
    assert spark.read.parquet(f"{snap}/fact_orders").count() == rows.count() - aside.count()
    warehouse.dim_customer_append(spark, small_dir, aside_dir=scratch + "/dim").count()
    assert spark.read.parquet(scratch + "/dim/count").first()[0] == rows.where("customer_name IS NULL OR country IS NULL").count()
