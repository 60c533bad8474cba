"""End-to-end jobs, the lake, history tables, cache rows and audits."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeshore import jobs
from lakeshore.plans import audit, cache, history, revenue
from lakeshore.sources import lake
from lakeshore.sources.database import id_ranges
from tests.support import assert_matches_sql, rows_of


def _same(a, b):
    return sorted(rows_of(a), key=repr) == sorted(rows_of(b), key=repr)


@pytest.mark.parametrize("ranges", [1, 7])
def test_a_full_extract_lands_every_row_as_it_is(spark, odd_dir, scratch, ranges):
    assert_matches_sql(jobs.full_extract(spark, odd_dir, lake_dir=scratch + "/lake", ranges=ranges), odd_dir, jobs.FULL_EXTRACT_SQL)
    for table in jobs.SOURCES:
        landed = lake.read_day(spark, scratch + "/lake", table, "2024-07-01")
        assert _same(landed, spark.read.parquet(f"{odd_dir}/{table}.parquet"))


def test_id_ranges_cover_every_row_once(spark):
    ids = spark.createDataFrame([(i,) for i in [None, -5, 7, 7, 7, 7, 7, 8, 10**12, None]], "id long")
    for parts in (1, 2, 5, 40):
        found = [ids.where(part).collect() for part in id_ranges(ids, "id", parts)]
        assert sorted((r.id for part in found for r in part), key=str) == sorted((r.id for r in ids.collect()), key=str)
        assert ids.limit(0).where(id_ranges(ids.limit(0), "id", parts)[0]).count() == 0


def test_lake_rerun_replaces_only_that_day(spark, small_dir, scratch):
    jobs.land_snapshots(spark, small_dir, scratch + "/lake", "2024-06-01")
    jobs.land_snapshots(spark, small_dir, scratch + "/lake", "2024-07-01")
    before = lake.read_day(spark, scratch + "/lake", "shop_orders", "2024-06-01").count()
    jobs.land_snapshots(spark, small_dir, scratch + "/lake", "2024-07-01")
    assert lake.read_day(spark, scratch + "/lake", "shop_orders", "2024-06-01").count() == before
    listed = lake.listing(spark, scratch + "/lake").collect()
    assert {r.key.split("/")[1] for r in listed} == {"2024-06-01", "2024-07-01"}


def test_read_day_nulls_unparseable_fields(spark, scratch):
    # a hand-written snapshot with bad values, made up for the test
    folder = scratch + "/lake/shop_orders/2024-07-01"
    import os
    os.makedirs(folder)
    with open(folder + "/part-0.csv", "w") as fh:
        fh.write("order_id,customer_id,product_id,quantity,unit_price,total_amount,status,order_date,extracted_at\n")
        fh.write("1,2,3,1.0,abc,10.00, shipped ,2024-01-01T10:00:00.000000,not a time\n")
        fh.write("x,,3,2,5.00,10.00,,,2024-07-01T00:00:00.000000\n")
    rows = lake.read_day(spark, scratch + "/lake", "shop_orders", "2024-07-01").orderBy("order_id").collect()
    assert rows[0].order_id is None and rows[0].customer_id is None and rows[0].status is None
    assert rows[1].quantity == 1 and rows[1].unit_price is None and rows[1].status == " shipped "
    assert rows[1].extracted_at is None


def test_batch_refresh_refuses_empty_snapshots(spark, small_dir, scratch):
    with pytest.raises(jobs.EmptySnapshotError) as err:
        jobs.batch_refresh(spark, small_dir, as_of="2000-01-01", warehouse_dir=scratch + "/wh")
    assert "customers" in str(err.value) and "shop_orders" in str(err.value)
    import os
    assert not os.path.exists(scratch + "/wh")


def test_star_refresh_keeps_keys_and_publishes_whole(spark, small_dir, scratch):
    star = scratch + "/star"
    jobs.star_refresh(spark, small_dir, "2024-06-01", star, published_at="2024-06-01T01:00:00Z")
    first = jobs.latest_star(spark, star)[0]
    jobs.star_refresh(spark, small_dir, "2024-07-01", star, published_at="2024-07-01T01:00:00Z")
    second = jobs.latest_star(spark, star)[0]
    old = {(r.customer_name, r.country): r.customer_key for r in spark.read.parquet(first + "/dim_customer").collect()}
    new = {(r.customer_name, r.country): r.customer_key for r in spark.read.parquet(second + "/dim_customer").collect()}
    assert all(new[k] == v for k, v in old.items())
    assert sorted(new.values()) == list(range(1, len(new) + 1))
    rerun = {r.table_name: r.rows for r in jobs.star_refresh(spark, small_dir, "2024-07-01", star).collect()}
    assert rerun["dim_customer"] == len(new)
    at = jobs.fact_rows_as_of(spark, star, "2024-06-10T00:00:00Z").first()
    assert at.snapshot_ts == dt.datetime(2024, 6, 1, 1, 0)
    assert at.rows == spark.read.parquet(first + "/fact_orders").count()
    assert jobs.fact_rows_as_of(spark, star, "2024-05-01T00:00:00Z").first().rows is None


def test_marts_refresh_reports_models(spark, small_dir, scratch):
    res = {r.model: r.rows for r in jobs.marts_refresh(spark, small_dir, out_dir=scratch + "/marts").collect()}
    assert set(res) == set(jobs.MART_NAMES)
    assert spark.read.parquet(scratch + "/marts/_tests").count() == 28


def test_clustered_write_keeps_rows_and_orders_files(spark, small_dir, scratch):
    from lakeshore.plans.warehouse import fact_orders

    out = jobs.clustered_write(spark, small_dir, out_dir=scratch + "/c", files=4)
    assert _same(out, fact_orders(spark, small_dir))
    per_file = out.groupBy(F.input_file_name().alias("f")).agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    spans = sorted((r.lo, r.hi) for r in per_file.collect() if r.lo is not None)
    for (a_lo, a_hi), (b_lo, b_hi) in zip(spans, spans[1:]):
        assert a_hi <= b_lo


def test_cache_rows(spark, mid_dir, scratch):
    rows = cache.kv_category(spark, mid_dir, out_dir=scratch + "/kv").collect()
    summary = {r.category: r for r in revenue.revenue_by_category(spark, mid_dir).collect() if r.category is not None}
    keys = {r.key for r in rows}
    assert len(keys) == len(rows)
    for r in rows:
        assert r.key == "revenue:category:" + r.fields["category"].lower().replace(" ", "_")
        s = summary[r.fields["category"]]
        assert r.fields["total_revenue"] == str(s.total_revenue) and r.fields["as_of_date"] == "2024-07-01"
        assert r.expires_at == dt.datetime(2024, 7, 2)
    cust = cache.kv_customer(spark, mid_dir, out_dir=scratch + "/kvc")
    assert cust.count() == cust.select("key").distinct().count()
    both = cache.kv_category(spark, mid_dir, out_dir=scratch + "/kv2").unionByName(cust)
    assert cache.live_keys(both, "revenue:category:", "2024-07-01T12:00:00Z").first().live_keys == len(rows)
    assert cache.live_keys(both, "revenue:category:", "2024-07-02T00:00:00Z").first().live_keys == 0
    served = cache.serve_category_revenue(both, revenue.revenue_by_category(spark, mid_dir), "2024-07-03T00:00:00Z")
    assert {r.served_from for r in served.collect()} == {"table"}


@pytest.mark.parametrize("job,sql", [
    (audit.audit_row_counts, audit.AUDIT_ROW_COUNTS_SQL),
    (audit.audit_schema, audit.AUDIT_SCHEMA_SQL),
    (audit.audit_diff, audit.AUDIT_DIFF_SQL),
], ids=["audit_row_counts", "audit_schema", "audit_diff"])
def test_audits_match_reference_sql(spark, mid_dir, job, sql):
    assert_matches_sql(job(spark, mid_dir), mid_dir, sql)


def test_freshness_audit(spark, small_dir):
    rows = {r.table_name: r for r in audit.audit_freshness(spark, small_dir).collect()}
    assert rows["customers"].rows == spark.read.parquet(f"{small_dir}/customers.parquet").count()
    assert all(r.last_modified is not None for r in rows.values())


SQL_CASES = [
    (cache.kv_category, cache.KV_CATEGORY_SQL),
    (cache.kv_customer, cache.KV_CUSTOMER_SQL),
    (jobs.lake_snapshot, jobs.LAKE_SNAPSHOT_SQL),
    (jobs.batch_refresh, jobs.BATCH_REFRESH_SQL),
    (jobs.star_refresh, jobs.STAR_REFRESH_SQL),
    (jobs.marts_refresh, jobs.MARTS_REFRESH_SQL),
    (history.incremental_model, history.INCREMENTAL_MODEL_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_jobs_match_reference_sql(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def test_upserts_write_changes_rather_than_all_orders(spark, scratch):
    first = [(i, dt.datetime(2024, 6, 1, 2), "pending") for i in range(200)]
    later = [(i, dt.datetime(2024, 6, 1 + i, 2), "shipped") for i in range(1, 6)]
    rows = spark.createDataFrame(first + later, "order_id long, extracted_at timestamp_ntz, status string")
    rows.write.parquet(f"{scratch}/in/shop_orders.parquet")
    found = history.order_upsert(spark, f"{scratch}/in", "2024-06-01", "2024-06-06", out_dir=f"{scratch}/out")
    assert {r.order_id for r in found.where("status = 'shipped'").collect()} == {1, 2, 3, 4, 5} and found.count() == 200
    written = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/out").count()
    assert written < 3 * 200
