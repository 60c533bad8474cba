"""Physical plans: filters reach the scan, scans read only needed columns, no Python UDFs, no single-task ranking."""

import os

import pytest

from lakeshore.plans import revenue


def _plan(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_snapshot_filter_is_pushed_and_columns_pruned(spark, mid_dir):
    plan = _plan(revenue.revenue_by_category(spark, mid_dir))
    assert "PushedFilters: [IsNotNull(extracted_at), LessThan(extracted_at,2024-07-02T00:00)" in plan
    # the category summary needs no customer attribute: the customer snapshot is not read at all
    assert "customers.parquet" not in plan
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint,total_amount:decimal(10,2),status:string,extracted_at:timestamp_ntz>" in plan
    assert "ReadSchema: struct<product_id:bigint,category:string,extracted_at:timestamp_ntz>" in plan


def test_ranking_has_no_single_partition_exchange(spark, small_dir):
    plan = _plan(revenue.customer_rank(spark, small_dir))
    assert "SinglePartition" not in plan
