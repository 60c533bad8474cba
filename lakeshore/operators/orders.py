"""Order enrichment and the operational order views.

All functions take current-state snapshots (see ``operators.snapshot``) of the
order, customer and product tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.ordering import global_row_number

ENRICHED_COLUMNS = [
    "order_id",
    "customer_name",
    "customer_email",
    "country",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "total_amount",
    "status",
    "order_date",
]


def _customer_side(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id",
        F.col("name").alias("customer_name"),
        F.col("email").alias("customer_email"),
        "country",
    )


def _product_side(products: DataFrame) -> DataFrame:
    return products.select("product_id", F.col("name").alias("product_name"), "category")


def not_cancelled(status: Column, keep_null_status: bool = False) -> Column:
    """Status differs from 'cancelled' exactly (case and spaces matter).

    A null status is dropped unless ``keep_null_status``.
    """
    if keep_null_status:
        return ~status.eqNullSafe(F.lit("cancelled"))
    return status != F.lit("cancelled")


def enrich_orders(
    orders: DataFrame, customers: DataFrame, products: DataFrame, keep_null_status: bool = False
) -> DataFrame:
    """Flat enriched orders: each order left-joined to its customer and product.

    The status filter runs before the joins, so removed orders are never
    shuffled. Orders without a matching customer or product keep null
    attributes. The joins are plain equi-joins: adaptive execution broadcasts
    a side once its measured size is below the threshold and splits the
    partition of a customer that holds a large share of the orders. It splits
    only joins of two freshly shuffled sides, so the current customers and
    products, which come out of an aggregate on the join key, are spread anew first.
    """
    spread = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = orders.where(not_cancelled(F.col("status"), keep_null_status))
    return (
        kept.join(_customer_side(customers).repartition(spread), "customer_id", "left")
        .join(_product_side(products).repartition(spread), "product_id", "left")
        .select(*ENRICHED_COLUMNS)
    )


def staging_orders(enriched: DataFrame) -> DataFrame:
    """Staging model: null ids dropped, unknown countries filled, status lower-cased, order day kept, email dropped."""
    return enriched.where(F.col("order_id").isNotNull()).select(
        "order_id",
        "customer_name",
        F.coalesce(F.col("country"), F.lit("Unknown")).alias("country"),
        "product_name",
        "category",
        "quantity",
        "unit_price",
        "total_amount",
        F.lower("status").alias("status"),
        F.col("order_date").cast("date").alias("order_date"),
    )


def star_facts(enriched: DataFrame) -> DataFrame:
    """Enriched orders whose customer and product natural keys are complete."""
    return enriched.where(
        F.col("customer_name").isNotNull()
        & F.col("country").isNotNull()
        & F.col("product_name").isNotNull()
        & F.col("category").isNotNull()
    )


def _with_both_sides(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders joined to their customer and product; one busy customer's orders can be split, as in ``enrich_orders``."""
    spread = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return orders.join(_customer_side(customers).repartition(spread), "customer_id").join(
        _product_side(products).repartition(spread), "product_id"
    )


def day_text(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd")


def order_details(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every order with a known customer and product, cancelled included, day as text, by original time and id."""
    return (
        _with_both_sides(orders, customers, products)
        .orderBy(F.col("order_date").asc_nulls_first(), F.col("order_id").asc_nulls_first())
        .select(
            "order_id",
            F.col("customer_name").alias("customer"),
            F.col("product_name").alias("product"),
            "category",
            "quantity",
            "unit_price",
            "total_amount",
            "status",
            day_text(F.col("order_date")).alias("order_date"),
        )
    )


def open_orders(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Pending or shipped orders with the customer's email, for follow-up."""
    return (
        _with_both_sides(orders.where(F.col("status").isin("pending", "shipped")), customers, products)
        .select(
            "order_id",
            F.col("customer_name").alias("customer"),
            F.col("customer_email").alias("email"),
            F.col("product_name").alias("product"),
            "status",
            day_text(F.col("order_date")).alias("order_date"),
        )
        .orderBy(F.col("order_date").asc_nulls_first(), F.col("order_id").asc_nulls_first())
    )


ORDER_PATH = r"^/orders/([0-9]+)$"


def requested_order_ids(requests: DataFrame) -> DataFrame:
    """Distinct order ids asked for on the single-order route, from the path."""
    return (
        requests.where(
            (F.col("endpoint") == F.lit("/orders/{order_id}")) & F.col("path").rlike(ORDER_PATH)
        )
        .select(F.regexp_extract("path", ORDER_PATH, 1).try_cast("bigint").alias("order_id"))
        .where(F.col("order_id").isNotNull())
        .distinct()
    )


def lookup_orders(ids: DataFrame, enriched: DataFrame) -> DataFrame:
    """Answer each requested id from enriched orders; ``found`` marks ids that exist."""
    answer = enriched.select(
        "order_id",
        F.lit(True).alias("_hit"),
        "customer_name",
        "country",
        "product_name",
        "category",
        "quantity",
        "total_amount",
        "status",
    )
    return ids.join(answer, "order_id", "left").select(
        "order_id",
        F.coalesce(F.col("_hit"), F.lit(False)).alias("found"),
        "customer_name",
        "country",
        "product_name",
        "category",
        "quantity",
        "total_amount",
        "status",
    )


MAX_PAGE = 200


def orders_page(enriched: DataFrame, limit: int = 20, offset: int = 0) -> DataFrame:
    """Rows offset+1 .. offset+limit of enriched orders by order id.

    Pages are cut from distributed row numbers, so no task holds
    offset + limit rows however deep the page is.
    """
    if isinstance(limit, bool) or not isinstance(limit, int) or not 1 <= limit <= MAX_PAGE:
        raise ValueError(f"limit must be an integer from 1 to {MAX_PAGE}")
    if isinstance(offset, bool) or not isinstance(offset, int) or offset < 0:
        raise ValueError("offset must be an integer of 0 or more")
    rows = enriched.select(
        "order_id",
        "customer_name",
        "country",
        "product_name",
        "category",
        "quantity",
        "total_amount",
        "status",
    )
    order = F.col("order_id").asc_nulls_last()
    numbered = global_row_number(rows, [order], "_position")
    return (
        numbered.where(F.col("_position").between(offset + 1, offset + limit))
        .orderBy("_position")
        .drop("_position")
    )
