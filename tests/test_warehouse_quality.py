"""Star schema, model marts and quality suites against reference SQL and direct checks."""

import pytest
from pyspark.sql import functions as F

from lakeshore.operators import warehouse as wh
from lakeshore.operators.quality import Rule, evaluate, suite_from_json, suite_to_json
from lakeshore.plans import quality, warehouse
from tests.support import assert_matches_sql

CASES = [
    (warehouse.dim_customer_append, warehouse.DIM_CUSTOMER_APPEND_SQL),
    (warehouse.dim_product_append, warehouse.DIM_PRODUCT_APPEND_SQL),
    (warehouse.fact_orders, warehouse.FACT_ORDERS_SQL),
    (warehouse.mart_dim_customer, warehouse.MART_DIM_CUSTOMER_SQL),
    (warehouse.mart_dim_product, warehouse.MART_DIM_PRODUCT_SQL),
    (warehouse.mart_fact_orders, warehouse.MART_FACT_ORDERS_SQL),
    (warehouse.mart_revenue_by_category, warehouse.MART_REVENUE_BY_CATEGORY_SQL),
    (warehouse.mart_revenue_by_customer, warehouse.MART_REVENUE_BY_CUSTOMER_SQL),
    (warehouse.audit_orphans, warehouse.AUDIT_ORPHANS_SQL),
    (warehouse.audit_nulls, warehouse.AUDIT_NULLS_SQL),
    (warehouse.dq_failing_rows, warehouse.DQ_FAILING_ROWS_SQL),
    (quality.dq_batch_suite, quality.DQ_BATCH_SUITE_SQL),
    (quality.dq_batch_fallback, quality.DQ_BATCH_FALLBACK_SQL),
    (quality.dq_gate, quality.DQ_GATE_SQL),
    (quality.dq_unique, quality.DQ_UNIQUE_SQL),
    (quality.dq_freshness, quality.DQ_FRESHNESS_SQL),
    (quality.dq_references, quality.DQ_REFERENCES_SQL),
    (quality.dq_source_constraints, quality.DQ_SOURCE_CONSTRAINTS_SQL),
    (quality.dq_extra_rules, quality.DQ_EXTRA_RULES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_append_keeps_existing_keys_and_rerun_adds_nothing(spark, small_dir):
    first = warehouse.dim_customer_append(spark, small_dir)
    # an existing dimension, made up for this test: a gap in its keys and one member the orders also hold
    existing = spark.createDataFrame(
        [(7, "Someone Else", "XX"), (40, *first.orderBy("customer_key").first()[1:])],
        "customer_key bigint, customer_name string, country string",
    )
    after = warehouse.dim_customer_append(spark, small_dir, existing=existing)
    rows = {(r.customer_name, r.country): r.customer_key for r in after.collect()}
    assert rows[("Someone Else", "XX")] == 7
    new_keys = sorted(k for k in rows.values() if k not in (7, 40))
    assert new_keys == list(range(41, 41 + len(new_keys)))
    assert len(rows) == after.count()
    again = warehouse.dim_customer_append(spark, small_dir, existing=after)
    assert again.count() == after.count()


def test_append_aborts_on_incomplete_keys(spark, mid_dir):
    with pytest.raises(wh.IncompleteKeyError):
        warehouse.dim_customer_append(spark, mid_dir, require_complete_keys=True)


def test_mart_keys_cover_one_to_n(spark, mid_dir):
    dim = warehouse.mart_dim_product(spark, mid_dir)
    keys = sorted(r[0] for r in dim.select("product_key").collect())
    assert keys == list(range(1, len(keys) + 1))


def test_model_tests_count_and_names(spark, small_dir):
    res = quality.dq_model_tests(spark, small_dir).collect()
    assert len(res) == 28
    names = {r.test for r in res}
    assert "fact_orders.customer_key.relationships" in names
    assert "fact_orders.assert_positive_amounts" in names


def test_warehouse_suite_has_fourteen_checks(spark, small_dir):
    res = quality.dq_warehouse_suite(spark, small_dir).collect()
    assert len(res) == 14 and len({r.name for r in res}) == 14


def test_expectation_suites_round_trip(spark, small_dir, scratch):
    res = quality.dq_expectation_suites(spark, small_dir, save_to=scratch + "/suites").collect()
    assert sorted({(r.suite) for r in res}) == ["orders_suite", "revenue_suite"]
    assert len(res) == 14
    saved = spark.read.json(scratch + "/suites").collect()
    back = {row.suite: suite_from_json(row.rules)[1] for row in saved}
    assert back["orders_suite"] == quality.ORDERS_SUITE


def test_batch_rules_on_known_batches(spark):
    # a good and a bad order batch, made up for this test
    rows = [
        (7, 1, "0.01", "good"), (8, 1, "100000.00", "good"), (9, 2147483647, "3.30", "good"),
        (None, 1, "8.00", "bad"), (11, None, "8.00", "bad"), (12, 0, "8.00", "bad"), (13, 1, "-0.01", "bad"),
    ]
    df = spark.createDataFrame(rows, "order_id bigint, customer_id bigint, amount string, batch_id string").select(
        "order_id", "customer_id", F.col("amount").cast("decimal(10,2)").alias("amount"),
        F.lit(None).cast("timestamp_ntz").alias("processed_timestamp"), "batch_id")
    res = quality.validate_batches(df).collect()
    failed = {(r.batch_id, r.rule) for r in res if not r.passed}
    assert {b for b, _ in failed} == {"bad"}
    assert len(failed) == 4
    verdicts = {r.batch_id: r for r in quality.batch_verdicts(df).collect()}
    assert verdicts["good"].accepted and verdicts["good"].failed_rules == []
    assert verdicts["bad"].failed_rules == sorted(verdicts["bad"].failed_rules)


def test_rule_on_missing_column_fails_without_raising(spark):
    df = spark.createDataFrame([(1,)], "a int")
    res = {r.rule: r for r in evaluate(df, [Rule("x", "not_null", "b"), Rule("e", "exists", "b")]).collect()}
    assert res["x"].passed is False and res["e"].actual == 1


def test_suite_json_round_trip():
    text = suite_to_json("s", quality.BATCH_SUITE)
    assert suite_from_json(text) == ("s", quality.BATCH_SUITE)


def test_gate_stages_accepted_and_quarantines_refused(spark, scratch):
    # two order batches made up for this test: one clean, one with a negative amount
    rows = [(1, 5, "10.00", "ok"), (2, 6, "12.00", "ok"), (3, 7, "-1.00", "bad"), (4, 8, "9.00", "bad")]
    df = spark.createDataFrame(rows, "order_id bigint, customer_id bigint, amount string, batch_id string").select(
        "order_id", "customer_id", F.col("amount").cast("decimal(10,2)").alias("amount"),
        F.lit(None).cast("timestamp_ntz").alias("processed_timestamp"), "batch_id")
    with pytest.raises(quality.BatchRefused) as err:
        quality.admit_batches(df, scratch + "/stg", scratch + "/q")
    assert "amount_between" in str(err.value)
    assert spark.read.parquet(scratch + "/stg").exceptAll(df.where("batch_id = 'ok'")).count() == 0
    assert spark.read.parquet(scratch + "/stg").columns == df.columns and spark.read.parquet(scratch + "/stg").count() == 2
    q = spark.read.parquet(scratch + "/q").collect()
    assert {r.batch_id for r in q} == {"bad"} and all(r.failed_rules == ["amount_between"] for r in q)
    only_bad = df.where("batch_id = 'bad'")
    verdicts = quality.admit_batches(only_bad, scratch + "/stg2", scratch + "/q2", raise_on_refusal=False).collect()
    assert [v.accepted for v in verdicts] == [False]
    import os
    assert not os.path.exists(scratch + "/stg2")


@pytest.mark.parametrize("job,sql", [
    (quality.dq_expectation_suites, quality.DQ_EXPECTATION_SUITES_SQL),
    (quality.dq_model_tests, quality.DQ_MODEL_TESTS_SQL),
    (quality.dq_report, quality.DQ_REPORT_SQL),
], ids=["dq_expectation_suites", "dq_model_tests", "dq_report"])
@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_suites_match_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)
