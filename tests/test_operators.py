"""Core operators on small built inputs: empty tables, ties, nulls and repeated rows."""

import datetime as dt

from pyspark.sql import functions as F

from lakeshore.operators.ordering import global_row_number, rank_by
from lakeshore.operators.quality import Rule, evaluate
from lakeshore.operators.snapshot import latest_per_key, snapshot


def test_row_numbers_are_dense_and_ordered(spark):
    df = spark.createDataFrame([(i % 7, f"n{i}") for i in range(200)], "g int, name string")
    rows = global_row_number(df, [F.col("g").asc(), F.col("name").asc()], "rn", partitions=5).collect()
    assert sorted(r.rn for r in rows) == list(range(1, 201))
    ordered = [(r.g, r.name) for r in sorted(rows, key=lambda r: r.rn)]
    assert ordered == sorted(ordered)


def test_row_numbers_on_empty_input(spark):
    empty = spark.createDataFrame([], "g int")
    assert global_row_number(empty, [F.col("g")], "rn").count() == 0


def test_rank_shares_ties_and_puts_nulls_last(spark):
    df = spark.createDataFrame([("a", 10), ("b", 30), ("c", 30), ("d", None), ("e", 5), ("f", None)], "k string, v int")
    got = {r.k: r.rank for r in rank_by(df, "v", "rank", partitions=3).collect()}
    assert got == {"b": 1, "c": 1, "a": 3, "e": 4, "d": 5, "f": 5}


def test_latest_per_key_keeps_one_of_copies(spark):
    t1, t2 = dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 2)
    # extract rows made up for this test: a repeated copy, a later change, and a row after the run date
    rows = [(1, "pending", t1), (1, "pending", t1), (1, "shipped", t2), (2, None, t1), (3, "x", dt.datetime(2024, 7, 5))]
    df = spark.createDataFrame(rows, "order_id bigint, status string, extracted_at timestamp_ntz")
    latest = {r.order_id: r.status for r in latest_per_key(df, "order_id").collect()}
    assert latest == {1: "shipped", 2: None, 3: "x"}
    as_of = {r.order_id: r.status for r in snapshot(df, "order_id", "2024-06-01").collect()}
    assert as_of == {1: "pending", 2: None}


def test_rules_on_an_empty_table(spark):
    empty = spark.createDataFrame([], "id bigint, amount decimal(10,2), d date")
    rules = [
        Rule("rows", "row_count", low=1),
        Rule("ids", "not_null", "id"),
        Rule("unique", "unique_rows", "id"),
        Rule("fresh", "freshness", "d", high=2),
        Rule("share", "share_unique", "id", low=0.99),
    ]
    got = {r.rule: (r.actual, r.passed) for r in evaluate(empty, rules, as_of="2024-07-01").collect()}
    assert got["rows"] == (0, False)
    assert got["ids"] == (0, True)
    assert got["unique"] == (0, True)
    assert got["fresh"] == (None, False)
    assert got["share"][1] is False


def test_extra_rules_on_empty_tables(spark, scratch):
    from lakeshore.plans import quality

    folder = scratch + "/empty"
    spark.createDataFrame([], "customer_id bigint, email string").write.parquet(folder + "/customers.parquet")
    spark.createDataFrame([], "records_in bigint, records_out bigint").write.parquet(folder + "/lineage_edges.parquet")
    spark.createDataFrame([], "order_id bigint").write.parquet(folder + "/order_batches.parquet")
    got = {r.rule: r for r in quality.dq_extra_rules(spark, folder).collect()}
    assert got["customers.email.pattern"].checked == 0 and got["customers.email.pattern"].ratio is None
    assert got["order_batches.order_id.unique_share"].passed is False


def test_rank_matches_plain_ranking_on_random_inputs(spark):
    import random

    rng = random.Random(11)
    for trial in range(4):
        n = rng.randint(1, 300)
        values = [rng.choice([None, rng.randint(0, 20), rng.randint(0, 5)]) for _ in range(n)]
        df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
        got = {r.id: r.rank for r in rank_by(df, "v", "rank", partitions=rng.randint(1, 9)).collect()}
        non_null = [v for v in values if v is not None]
        for i, v in enumerate(values):
            if v is None:
                want = len(non_null) + 1
            else:
                want = 1 + sum(1 for w in non_null if w > v)
            assert got[i] == want, (trial, i, v, got[i], want)
