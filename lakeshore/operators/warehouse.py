"""Star schema: dimensions with stable surrogate keys, the order fact, and the model marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lakeshore.functions.money import avg_money
from lakeshore.functions.timefmt import date_lit
from lakeshore.operators.ordering import global_row_number

DIMENSIONS = {
    "customer": ("customer_key", "customer_name", "country"),
    "product": ("product_key", "product_name", "category"),
}


class IncompleteKeyError(ValueError):
    """Raised when a row cannot become a dimension member because part of its natural key is null."""


def empty_dimension(spark, kind: str) -> DataFrame:
    key, a, b = DIMENSIONS[kind]
    return spark.createDataFrame([], f"{key} bigint, {a} string, {b} string")


def require_complete(enriched: DataFrame, columns: list[str]) -> None:
    """Fail, before anything is written, when any row has a null in ``columns``."""
    bad = enriched.where(reduce(lambda x, y: x | y, [F.col(c).isNull() for c in columns]))
    if bad.limit(1).count() > 0:
        raise IncompleteKeyError(f"rows with a null in {', '.join(columns)} cannot be dimension members")


def set_aside_incomplete(enriched: DataFrame, columns: list[str], out: str) -> DataFrame:
    """Write the rows once to ``out``, those with a null in ``columns`` apart from the others; returns the complete ones.

    ``rows/complete=false`` below ``out`` holds the rows set aside, ``count`` their number.
    """
    spark, seen = enriched.sparkSession, Observation()
    complete = reduce(lambda x, y: x & y, [F.col(c).isNotNull() for c in columns])
    enriched.withColumn("complete", complete).observe(seen, F.count_if(~F.col("complete")).alias("set_aside")).write.partitionBy(
        "complete"
    ).parquet(f"{out}/rows")
    spark.createDataFrame([(seen.get["set_aside"],)], "set_aside bigint").write.parquet(f"{out}/count")
    stored = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in enriched.schema)
    return spark.read.schema(f"{stored}, complete boolean").parquet(f"{out}/rows").where("complete").drop("complete")


def append_members(enriched: DataFrame, existing: DataFrame, kind: str, require_complete_keys: bool = True) -> DataFrame:
    """Existing dimension rows unchanged plus one row per unseen natural key.

    New keys are exactly max(existing key, 0) + 1 .. + k, assigned in natural
    key order by a distributed numbering (no single-task window). With
    ``require_complete_keys`` a row with a null key part aborts the append;
    otherwise such rows are left out, since they cannot be members.
    """
    key, a, b = DIMENSIONS[kind]
    if require_complete_keys:
        require_complete(enriched, [a, b])
    members = enriched.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(a, b).distinct()
    unseen = members.join(existing.select(a, b), [a, b], "left_anti")
    top = existing.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint")).first()[0]
    numbered = global_row_number(unseen, [F.col(a).asc(), F.col(b).asc()], "_n")
    added = numbered.select((F.lit(top) + F.col("_n")).cast("bigint").alias(key), a, b)
    return existing.select(key, a, b).unionByName(added)


def fact_orders(enriched: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Orders whose full natural keys are found in both dimensions, with their surrogate keys."""
    return (
        enriched.join(dim_customer, ["customer_name", "country"], "inner")
        .join(dim_product, ["product_name", "category"], "inner")
        .select(
            "order_id",
            "customer_key",
            "product_key",
            "quantity",
            "unit_price",
            "total_amount",
            "status",
            "order_date",
        )
    )


def numbered_dimension(staging: DataFrame, kind: str) -> DataFrame:
    """Distinct (name, attribute) pairs, nulls kept, numbered 1..n by name (nulls last).

    Pairs sharing a name are numbered in attribute order, which the model
    leaves open.
    """
    key, a, b = DIMENSIONS[kind]
    pairs = staging.select(a, b).distinct()
    numbered = global_row_number(pairs, [F.col(a).asc_nulls_last(), F.col(b).asc_nulls_last()], key)
    return numbered.select(key, a, b)


def name_joined_fact(staging: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Staging joined to the dimensions on names only; a name with several rows repeats the order."""
    return (
        staging.join(dim_customer.select("customer_key", "customer_name"), "customer_name", "left")
        .join(dim_product.select("product_key", "product_name"), "product_name", "left")
        .select(
            "order_id",
            "customer_key",
            "product_key",
            "quantity",
            "unit_price",
            "total_amount",
            "status",
            "order_date",
        )
    )


def mart_revenue(fact: DataFrame, dimension: DataFrame, kind: str, as_of) -> DataFrame:
    """Revenue per dimension attribute(s) over the model fact, stamped with the run date."""
    key, a, b = DIMENSIONS[kind]
    groups = [b] if kind == "product" else [a, b]
    joined = fact.join(dimension.select(key, *groups), key, "left")
    agg = joined.groupBy(*groups).agg(
        F.count("order_id").alias("order_count"),
        F.sum("total_amount").cast("decimal(20,2)").alias("total_revenue"),
        F.count("total_amount").alias("_amounts"),
    )
    return agg.select(
        *groups,
        "order_count",
        "total_revenue",
        avg_money(F.col("total_revenue"), F.col("_amounts")).alias("avg_order_value"),
        date_lit(as_of).alias("as_of_date"),
    )
