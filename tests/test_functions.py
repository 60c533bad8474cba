"""Scalar helpers against plain-Python definitions."""

import decimal
import random

from pyspark.sql import functions as F

from lakeshore.functions.ddl import ddl_columns
from lakeshore.functions.money import avg_money, share_tenths
from lakeshore.functions.text import dotted, slug


def _half_away(value: decimal.Decimal, places: str) -> decimal.Decimal:
    return value.quantize(decimal.Decimal(places), rounding=decimal.ROUND_HALF_UP)


def test_avg_money_rounds_half_away_from_zero(spark):
    rng = random.Random(7)
    cases = [
        (decimal.Decimal("149.95"), 2),   # 74.975 -> 74.98
        (decimal.Decimal("-149.95"), 2),  # -74.975 -> -74.98
        (decimal.Decimal("0.01"), 2),     # 0.005 -> 0.01
        (decimal.Decimal("0.00"), 3),
        (decimal.Decimal("99999999999.99"), 7),
    ]
    cases += [(decimal.Decimal(rng.randint(-10**9, 10**9)) / 100, rng.randint(1, 10**4)) for _ in range(300)]
    df = spark.createDataFrame([(str(s), n) for s, n in cases], "s string, n bigint").select(
        F.col("s").cast("decimal(20,2)").alias("s"), "n"
    )
    got = [r[0] for r in df.select(avg_money(F.col("s"), F.col("n"))).collect()]
    for (s, n), g in zip(cases, got):
        assert g == _half_away(s / n, "0.01"), (s, n, g)
    assert df.select(avg_money(F.col("s"), F.lit(0))).first()[0] is None


def test_share_tenths(spark):
    rng = random.Random(3)
    cases = [(1, 8), (5, 9), (2, 9), (1, 2000), (0, 5)] + [(rng.randint(0, 500), rng.randint(500, 1000)) for _ in range(200)]
    df = spark.createDataFrame(cases, "part bigint, whole bigint")
    got = [r[0] for r in df.select(share_tenths(F.col("part"), F.col("whole"))).collect()]
    for (p, w), g in zip(cases, got):
        assert g == _half_away(decimal.Decimal(100 * p) / w, "0.1"), (p, w, g)


def test_text_helpers(spark):
    row = spark.createDataFrame([("Home & Garden Tools", "pg", "", "public", "orders")], "c string, a string, b string, d string, e string").select(
        slug(F.col("c")).alias("s"), dotted(F.col("a"), F.col("b"), F.col("d"), F.col("e")).alias("q")
    ).first()
    assert row.s == "home_&_garden_tools" and row.q == "pg..public.orders"


def test_ddl_columns_keeps_type_parameters():
    assert ddl_columns("a decimal(10,2), b map<string,string>, c int") == [
        ("a", "decimal(10,2)"), ("b", "map<string,string>"), ("c", "int")
    ]


def test_shuffle_sizing():
    from lakeshore.session import shuffle_partitions_for

    assert shuffle_partitions_for(100 * 1024**4, cores=8000) == 409600
    assert shuffle_partitions_for(10, cores=8) == 8
