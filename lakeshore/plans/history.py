"""Keeping current and historical tables from daily extracts: upserts, incremental loads, SCD types 1 and 2.

Each job writes its result as a new version folder and returns it read
back, so a reader sees either the previous version or the new one, never a
half-applied change.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.timefmt import as_date, ntz_lit, on_or_before_day
from lakeshore.operators.orders import staging_orders
from lakeshore.operators.snapshot import latest_per_key, snapshot
from lakeshore.plans.common import ENRICHED_CTE, RUN_DATE, SNAPSHOT_CTES, current, enriched, snapshot_ctes_at
from lakeshore.session import run_dir, use_platform_settings
from lakeshore.sources.tables import read_if_present, read_table

START_DATE = dt.date(2024, 6, 1)
_MERGE_SHARE = 4  # changed orders are merged into the table once they exceed this part of it


def _days(d1, d2):
    day = as_date(d1) + dt.timedelta(days=1)
    while day <= as_date(d2):
        yield day
        day += dt.timedelta(days=1)


def upsert_latest(current_rows: DataFrame, changes: DataFrame, key: str, order_col: str = "extracted_at") -> DataFrame:
    """Merge extract rows into a current-state table: a later row replaces the stored one, a new id is inserted.

    Equal (key, order_col) rows are copies, so reapplying changes nothing.
    """
    return latest_per_key(current_rows.unionByName(changes), key, order_col)


def order_upsert(
    spark: SparkSession, data_dir: str, d1=START_DATE, d2=RUN_DATE, out_dir: str | None = None
) -> DataFrame:
    """Current orders kept by upserting each day's extract rows, day by day from d1 to d2.

    The days' rows are merged into a small table of changed orders, and that
    into the table of all orders once it has grown to a quarter of it, and at
    the end. So a day costs about as much as its changes, not a rewrite of all
    orders. The current orders after any day are the latest rows of both.
    """
    use_platform_settings(spark)
    out = out_dir or run_dir(spark, "order_upsert")
    raw = read_table(spark, data_dir, "shop_orders")

    def stored(rows: DataFrame, name: str, day) -> DataFrame:
        path = f"{out}/{name}/day={as_date(day).isoformat()}"
        rows.write.mode("overwrite").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    everything = stored(snapshot(raw, "order_id", d1), "orders", d1)
    size, none, last = everything.count(), raw.where(F.lit(False)), as_date(d2)
    changed = none
    for day in _days(d1, d2):
        extracted = F.col("extracted_at")
        changes = raw.where(~on_or_before_day(extracted, day - dt.timedelta(days=1)) & on_or_before_day(extracted, day))
        changed = stored(upsert_latest(changed, changes, "order_id"), "changed", day)
        if day == last or changed.count() * _MERGE_SHARE > size:
            everything = stored(upsert_latest(everything, changed, "order_id"), "orders", day)
            size, changed = everything.count(), none
    return everything


def incremental_extract(
    spark: SparkSession, data_dir: str, as_of=RUN_DATE, mark=None, state_dir: str | None = None
) -> DataFrame:
    """Current orders placed after the stored high-water mark; writes them, then the advanced mark.

    ``mark`` overrides the stored one. With no mark (a first run) every order
    with an order date is returned.
    """
    state = state_dir or run_dir(spark, "incremental_extract")
    if mark is None:
        stored = read_if_present(spark, f"{state}/mark")
        mark = stored.agg(F.max("mark")).first()[0] if stored is not None else None
    orders = current(spark, data_dir, "shop_orders", as_of).where(F.col("order_date").isNotNull())
    if mark is not None:
        orders = orders.where(F.col("order_date") > ntz_lit(mark))
    # the extract is safely written before the mark moves past its rows
    path = f"{state}/extract-{uuid.uuid4().hex}"
    orders.write.parquet(path)
    extracted = spark.read.schema(orders.schema).parquet(path)
    newest = extracted.agg(F.max("order_date")).first()[0]
    new_mark = newest if newest is not None else mark
    if new_mark is not None:
        spark.createDataFrame([(new_mark,)], "mark timestamp_ntz").write.mode("append").parquet(f"{state}/mark")
    return extracted


def incremental_model(
    spark: SparkSession, data_dir: str, d1=START_DATE, d2=RUN_DATE, lookback_days: int = 7, out_dir: str | None = None
) -> DataFrame:
    """Incremental staging model: append unseen orders and rebuild only the most recent week.

    The table is partitioned by order day; the run appends new ids into older
    days and overwrites only the day partitions of the rebuilt range (and the
    partition of orders without a date).
    """
    out = out_dir or run_dir(spark, "incremental_model")
    table = f"{out}/stg_orders"
    day = F.col("order_date")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def by_day(df):
        # range-partition on (day, id): each task writes a few contiguous days, and a
        # very large day is still split over several tasks
        return df.repartitionByRange(n, "order_day", "order_id")

    by_day(staging_orders(enriched(spark, data_dir, d1)).withColumn("order_day", day)).write.mode(
        "overwrite"
    ).partitionBy("order_day").parquet(table)
    cutoff = F.lit((as_date(d2) - dt.timedelta(days=lookback_days)).isoformat()).cast("date")
    stored = spark.read.parquet(table)
    kept = stored.where(day < cutoff).select("order_id")
    fresh = staging_orders(enriched(spark, data_dir, d2)).join(kept, "order_id", "left_anti").withColumn("order_day", day)
    fresh = fresh.persist()
    old_days = fresh.where(day < cutoff)
    rebuilt = fresh.where((day >= cutoff) | day.isNull())
    by_day(old_days).write.mode("append").partitionBy("order_day").parquet(table)
    touched = [r[0] for r in stored.where((day >= cutoff) | day.isNull()).select("order_day").distinct().collect()]
    by_day(rebuilt).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "order_day"
    ).parquet(table)
    # recent day partitions with no rows left after the rebuild are emptied explicitly
    left = {r[0] for r in rebuilt.select("order_day").distinct().collect()}
    gone = [d for d in touched if d not in left]
    if gone:
        empty = spark.read.parquet(table).where(F.lit(False))
        for d in gone:
            empty.select(*[c for c in empty.columns if c != "order_day"]).write.mode("overwrite").parquet(
                f"{table}/order_day={'__HIVE_DEFAULT_PARTITION__' if d is None else d.isoformat()}"
            )
    fresh.unpersist()
    return spark.read.parquet(table).drop("order_day")


def dim_scd1(spark: SparkSession, data_dir: str, d1=START_DATE, d2=RUN_DATE, out_dir: str | None = None) -> DataFrame:
    """Type-1 customer dimension: merge the extracts after d1 up to d2, updating in place and inserting new ids."""
    use_platform_settings(spark)
    out = out_dir or run_dir(spark, "dim_scd1")
    raw = read_table(spark, data_dir, "customers").withColumn("updated_at", F.col("extracted_at"))
    start = snapshot(raw, "customer_id", d1)
    start.write.mode("overwrite").parquet(f"{out}/v0")
    changes = raw.where(~on_or_before_day(F.col("extracted_at"), d1) & on_or_before_day(F.col("extracted_at"), d2))
    merged = upsert_latest(spark.read.parquet(f"{out}/v0"), changes, "customer_id")
    merged.select("customer_id", "name", "email", "country", "created_at", "updated_at").write.mode(
        "overwrite"
    ).parquet(f"{out}/v1")
    return spark.read.parquet(f"{out}/v1")


def dim_scd2(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Type-2 customer history: a version opens when name, email or country change.

    The window is per customer, so each task holds one customer's extracts.
    """
    use_platform_settings(spark)
    rows = (
        read_table(spark, data_dir, "customers")
        .where(on_or_before_day(F.col("extracted_at"), as_of))
        .dropDuplicates(["customer_id", "extracted_at"])
    )
    by_time = Window.partitionBy("customer_id").orderBy("extracted_at")
    attrs = ["name", "email", "country"]
    changed = F.lit(False)
    for a in attrs:
        changed = changed | ~F.col(a).eqNullSafe(F.lag(a).over(by_time))
    opens = rows.withColumn("_first", F.row_number().over(by_time) == 1).withColumn("_changed", changed).where(
        F.col("_first") | F.col("_changed")
    )
    versions = Window.partitionBy("customer_id").orderBy("extracted_at")
    valid_to = F.lead("extracted_at").over(versions)
    return opens.select(
        "customer_id",
        *attrs,
        F.col("extracted_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


DIM_SCD1_SQL = """
SELECT customer_id, name, email, country, created_at, extracted_at AS updated_at
FROM customers WHERE CAST(extracted_at AS DATE) <= DATE '2024-07-01'
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC) = 1
"""

DIM_SCD2_SQL = """
WITH r AS (SELECT DISTINCT ON (customer_id, extracted_at) * FROM customers
           WHERE CAST(extracted_at AS DATE) <= DATE '2024-07-01'),
o AS (SELECT *, row_number() OVER w = 1 AS first_row,
             name IS DISTINCT FROM lag(name) OVER w OR email IS DISTINCT FROM lag(email) OVER w
             OR country IS DISTINCT FROM lag(country) OVER w AS changed
      FROM r WINDOW w AS (PARTITION BY customer_id ORDER BY extracted_at)),
v AS (SELECT * FROM o WHERE first_row OR changed)
SELECT customer_id, name, email, country, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS valid_to,
       lead(extracted_at) OVER (PARTITION BY customer_id ORDER BY extracted_at) IS NULL AS is_current
FROM v
"""

ORDER_UPSERT_SQL = f"WITH {SNAPSHOT_CTES} SELECT * FROM o"

INCREMENTAL_EXTRACT_SQL = f"WITH {SNAPSHOT_CTES} SELECT * FROM o WHERE order_date IS NOT NULL"


def _stg_sql(day: str, name: str) -> str:
    enriched_cte = ENRICHED_CTE.replace("enriched AS", f"enriched_{name} AS").replace(
        "FROM o ", f"FROM o_{name} o "
    ).replace("LEFT JOIN c ", f"LEFT JOIN c_{name} c ").replace("LEFT JOIN p ", f"LEFT JOIN p_{name} p ")
    snaps = (
        snapshot_ctes_at(day).replace("o AS", f"o_{name} AS").replace("c AS", f"c_{name} AS").replace("p AS", f"p_{name} AS")
    )
    return f"""{snaps}, {enriched_cte},
stg_{name} AS (SELECT order_id, customer_name, coalesce(country, 'Unknown') AS country, product_name, category,
                      quantity, unit_price, total_amount, lower(status) AS status, CAST(order_date AS DATE) AS order_date
               FROM enriched_{name} WHERE order_id IS NOT NULL)"""


INCREMENTAL_MODEL_SQL = f"""
WITH {_stg_sql("2024-06-01", "d1")}, {_stg_sql("2024-07-01", "d2")},
kept AS (SELECT * FROM stg_d1 WHERE order_date < DATE '2024-06-24')
SELECT * FROM kept
UNION ALL
SELECT * FROM stg_d2 WHERE order_id NOT IN (SELECT order_id FROM kept)
"""
