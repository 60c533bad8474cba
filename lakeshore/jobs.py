"""End-to-end jobs: the daily batch refresh, the star-schema refresh, the model marts, and the lake landing.

These compose the operators; they are plain functions, not a scheduler.
Outputs go below a warehouse folder given by the caller (a new run folder
under the shared folder by default).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.ddl import ddl_columns
from lakeshore.functions.timefmt import as_date, as_instant, date_lit, instant_lit, on_or_before_day
from lakeshore.operators import warehouse as wh
from lakeshore.operators.orders import enrich_orders
from lakeshore.operators.revenue import revenue_by_category, revenue_by_customer
from lakeshore.operators.snapshot import EXTRACT_KEYS, snapshot
from lakeshore.plans.common import RUN_DATE, enriched
from lakeshore.session import run_dir, use_platform_settings
from lakeshore.sources import database, lake
from lakeshore.sources.tables import read_if_present, read_table

SOURCES = ("customers", "products", "shop_orders")

# Declared warehouse tables; a refresh replaces their rows and keeps these definitions.
WAREHOUSE_DDL = {
    "orders_enriched": "order_id bigint, customer_name string, customer_email string, country string, "
    "product_name string, category string, quantity int, unit_price decimal(10,2), total_amount decimal(10,2), "
    "status string, order_date timestamp_ntz",
    "revenue_by_customer": "customer_name string, country string, order_count bigint, total_revenue decimal(20,2), "
    "avg_order_value decimal(14,2), as_of_date date",
    "revenue_by_category": "category string, order_count bigint, total_revenue decimal(20,2), "
    "avg_order_value decimal(14,2), as_of_date date",
    "dim_customer": "customer_key bigint, customer_name string, country string",
    "dim_product": "product_key bigint, product_name string, category string",
    "fact_orders": "order_id bigint, customer_key bigint, product_key bigint, quantity int, unit_price decimal(10,2), "
    "total_amount decimal(10,2), status string, order_date timestamp_ntz",
}


class EmptySnapshotError(RuntimeError):
    pass


def _typed(df: DataFrame, ddl: str) -> DataFrame:
    cols = ddl_columns(ddl)
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in cols])


def _namespace(path: str) -> str:
    return "lakeshore_wh_" + uuid.uuid5(uuid.NAMESPACE_URL, path).hex[:12]


def create_tables(spark: SparkSession, warehouse_dir: str, tables) -> str:
    """Create the typed warehouse tables at their locations if absent; returns the namespace."""
    ns = _namespace(warehouse_dir)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns} LOCATION '{warehouse_dir}/_catalog'")
    for t in tables:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {ns}.{t} ({WAREHOUSE_DDL[t]}) USING parquet LOCATION '{warehouse_dir}/{t}'"
        )
    return ns


def replace_rows(df: DataFrame, ns: str, table: str) -> int:
    """Replace a warehouse table's rows, keeping its definition; returns the rows written."""
    obs = Observation(f"replace_{table}")
    _typed(df, WAREHOUSE_DDL[table]).observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(
        f"{ns}.{table}", overwrite=True
    )
    return int(obs.get["rows"])


def land_snapshots(spark: SparkSession, data_dir: str, lake_dir: str, as_of=RUN_DATE) -> list[tuple[str, int]]:
    """Write each source table's snapshot at ``as_of`` to the lake; returns (table, rows written)."""
    use_platform_settings(spark)
    out = []
    for table in SOURCES:
        snap = snapshot(read_table(spark, data_dir, table), EXTRACT_KEYS[table], as_of)
        out.append((table, lake.write_day(snap, lake_dir, table, as_of)))
    return out


def lake_snapshot(spark: SparkSession, data_dir: str, as_of=RUN_DATE, lake_dir: str | None = None) -> DataFrame:
    """Land the three source snapshots at a date as CSV with a header; report rows written per table."""
    written = land_snapshots(spark, data_dir, lake_dir or run_dir(spark, "lake"), as_of)
    return spark.createDataFrame(
        [(t, as_date(as_of), n) for t, n in written], "table_name string, snapshot_date date, rows bigint"
    )


def full_extract(
    spark: SparkSession,
    data_dir: str,
    as_of=RUN_DATE,
    lake_dir: str | None = None,
    ranges: int = 8,
    url: str | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Pull the three source tables whole, in parallel id ranges, and land them as the day's snapshot.

    ``url`` names the database connection; without one the tables in
    ``data_dir`` stand in for it. Every row lands as it is, repeated rows
    included. Reports rows and distinct ids of what was landed, read back.
    """
    use_platform_settings(spark)
    lake_dir = lake_dir or run_dir(spark, "lake")
    found = []
    for table in SOURCES:
        key = EXTRACT_KEYS[table]
        lake.write_day(database.whole_table(spark, table, key, ranges, url, properties, data_dir), lake_dir, table, as_of)
        found.append(
            lake.read_day(spark, lake_dir, table, as_of).agg(
                F.lit(table).alias("table_name"), date_lit(as_of).alias("snapshot_date"), F.count("*").alias("rows"), F.count_distinct(key).alias("ids")
            )
        )
    return found[0].unionAll(found[1]).unionAll(found[2])


FULL_EXTRACT_SQL = """
SELECT 'customers' AS table_name, DATE '2024-07-01' AS snapshot_date, count(*) AS rows, count(DISTINCT customer_id) AS ids FROM customers
UNION ALL SELECT 'products', DATE '2024-07-01', count(*), count(DISTINCT product_id) FROM products
UNION ALL SELECT 'shop_orders', DATE '2024-07-01', count(*), count(DISTINCT order_id) FROM shop_orders
"""


def refuse_empty_snapshots(spark: SparkSession, data_dir: str, as_of) -> None:
    """Fail, naming every source table with no rows extracted on or before ``as_of``."""
    empty = [
        t
        for t in SOURCES
        if read_table(spark, data_dir, t).where(on_or_before_day(F.col("extracted_at"), as_of)).isEmpty()
    ]
    if empty:
        raise EmptySnapshotError(f"empty snapshots at {as_date(as_of)}: {', '.join(empty)}")


def refresh_tables(spark: SparkSession, data_dir: str, warehouse_dir: str, as_of=RUN_DATE) -> DataFrame:
    """The daily batch refresh.

    Refuses empty source snapshots before writing anything, lands the
    snapshots in the lake, reads that day back with the declared schemas,
    builds enriched orders and both revenue summaries, and replaces the
    warehouse tables' rows. Returns rows per written table.
    """
    use_platform_settings(spark)
    refuse_empty_snapshots(spark, data_dir, as_of)
    lake_dir = f"{warehouse_dir}/lake"
    land_snapshots(spark, data_dir, lake_dir, as_of)
    orders, customers, products = (lake.read_day(spark, lake_dir, t, as_of) for t in ("shop_orders", "customers", "products"))
    rows = enrich_orders(orders, customers, products).persist()
    try:
        ns = create_tables(spark, warehouse_dir, ("orders_enriched", "revenue_by_customer", "revenue_by_category"))
        counts = [
            ("orders_enriched", replace_rows(rows, ns, "orders_enriched")),
            ("revenue_by_customer", replace_rows(revenue_by_customer(rows, as_of), ns, "revenue_by_customer")),
            ("revenue_by_category", replace_rows(revenue_by_category(rows, as_of), ns, "revenue_by_category")),
        ]
    finally:
        rows.unpersist()
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def batch_refresh(spark: SparkSession, data_dir: str, as_of=RUN_DATE, warehouse_dir: str | None = None) -> DataFrame:
    """Daily refresh: land, refuse empty, enrich, summarise, write and report rows per table."""
    return refresh_tables(spark, data_dir, warehouse_dir or run_dir(spark, "warehouse"), as_of)


# ------------------------------------------------------------------ star schema snapshots

def _publications(spark: SparkSession, star_dir: str) -> DataFrame | None:
    return read_if_present(spark, f"{star_dir}/_published")


def latest_star(spark: SparkSession, star_dir: str, at=None):
    """The newest published star snapshot (at or before ``at``): (path, published_at) or None."""
    pubs = _publications(spark, star_dir)
    if pubs is None:
        return None
    if at is not None:
        pubs = pubs.where(F.col("published_at") <= instant_lit(at))
    row = pubs.orderBy(F.col("published_at").desc(), F.col("path").desc()).select("path", "published_at").first()
    return None if row is None else (row.path, row.published_at)


def star_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of=RUN_DATE,
    star_dir: str | None = None,
    published_at=None,
    require_complete_keys: bool = False,
) -> DataFrame:
    """Append unseen dimension members, rebuild the fact, and publish the three tables as one snapshot.

    The tables are written to a new snapshot folder; only after all three
    are complete is a publication record appended, so readers see the old or
    the new snapshot, never a mix. Enriched orders with a null natural-key part
    are set aside with their count in the snapshot's ``set_aside`` folder; with
    ``require_complete_keys`` they abort the job before anything is written.
    """
    star_dir = star_dir or run_dir(spark, "star")
    rows, parts = enriched(spark, data_dir, as_of), ["customer_name", "country", "product_name", "category"]
    if require_complete_keys:
        wh.require_complete(rows, parts)
    previous = latest_star(spark, star_dir)
    if previous is None:
        dim_c, dim_p = wh.empty_dimension(spark, "customer"), wh.empty_dimension(spark, "product")
    else:
        dim_c = spark.read.parquet(f"{previous[0]}/dim_customer")
        dim_p = spark.read.parquet(f"{previous[0]}/dim_product")
    snap = f"{star_dir}/snapshot={uuid.uuid4().hex}"
    complete = wh.set_aside_incomplete(rows, parts, f"{snap}/set_aside")
    stored = spark.read.schema(WAREHOUSE_DDL["orders_enriched"]).parquet(f"{snap}/set_aside/rows")  # all orders, read once from the sources
    new_c = wh.append_members(stored, dim_c, "customer", False)
    new_p = wh.append_members(stored, dim_p, "product", False)
    counts = []
    for name, df in (("dim_customer", new_c), ("dim_product", new_p)):
        obs = Observation(f"star_{name}")
        _typed(df, WAREHOUSE_DDL[name]).observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(f"{snap}/{name}")
        counts.append((name, int(obs.get["rows"])))
    fact = wh.fact_orders(
        complete, spark.read.parquet(f"{snap}/dim_customer"), spark.read.parquet(f"{snap}/dim_product")
    )
    obs = Observation("star_fact")
    _typed(fact, WAREHOUSE_DDL["fact_orders"]).observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(
        f"{snap}/fact_orders"
    )
    counts.append(("fact_orders", int(obs.get["rows"])))
    moment = as_instant(published_at) if published_at is not None else dt.datetime.now(dt.timezone.utc)
    spark.createDataFrame([(snap, moment)], "path string, published_at timestamp").write.mode("append").parquet(
        f"{star_dir}/_published"
    )
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def fact_rows_as_of(spark: SparkSession, star_dir: str, at) -> DataFrame:
    """Time travel: the fact row count of the newest snapshot published at or before ``at``."""
    found = latest_star(spark, star_dir, at)
    if found is None:
        return spark.createDataFrame([(None, None)], "snapshot_ts timestamp, rows bigint")
    path, published = found
    return spark.read.parquet(f"{path}/fact_orders").agg(
        F.lit(published).cast("timestamp").alias("snapshot_ts"), F.count(F.lit(1)).alias("rows")
    )


def clustered_write(spark: SparkSession, data_dir: str, as_of=RUN_DATE, out_dir: str | None = None, files: int | None = None) -> DataFrame:
    """Write the order fact range-partitioned on (order_date, customer_key) and sorted within files.

    Each file then covers a narrow order-date range and its row-group
    statistics let date and customer filters skip most of the data.
    """
    from lakeshore.plans.warehouse import fact_orders

    out = out_dir or run_dir(spark, "fact_orders_clustered")
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    fact = fact_orders(spark, data_dir, as_of)
    fact.repartitionByRange(n, "order_date", "customer_key").sortWithinPartitions("order_date", "customer_key").write.mode(
        "overwrite"
    ).parquet(out)
    return spark.read.parquet(out)


# ------------------------------------------------------------------ model marts

MART_NAMES = ("stg_orders_enriched", "dim_customer", "dim_product", "fact_orders", "revenue_by_category", "revenue_by_customer")


def marts_refresh(spark: SparkSession, data_dir: str, as_of=RUN_DATE, out_dir: str | None = None) -> DataFrame:
    """Build staging (a view), both numbered dimensions, the name-joined fact and the revenue marts, then test them.

    The marts are rebuilt in full; the model test results are written next to
    them and failures do not remove built models. Returns rows per model.
    """
    from lakeshore.plans.quality import run_model_tests
    from lakeshore.plans.warehouse import Marts

    out = out_dir or run_dir(spark, "marts")
    marts = Marts(spark, data_dir, as_of)
    marts.staging.createOrReplaceTempView("stg_orders_enriched")
    built = {
        "dim_customer": marts.dim_customer,
        "dim_product": marts.dim_product,
        "fact_orders": marts.fact,
        "revenue_by_category": marts.revenue_by_category(),
        "revenue_by_customer": marts.revenue_by_customer(),
    }
    counts = [("stg_orders_enriched", spark.table("stg_orders_enriched").count())]
    for name, df in built.items():
        obs = Observation(f"mart_{name}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{out}/{name}")
        counts.append((name, int(obs.get["rows"])))
    models = {name: spark.read.parquet(f"{out}/{name}") for name in built}
    models["stg_orders_enriched"] = spark.table("stg_orders_enriched")
    models["orders_enriched"] = enriched(spark, data_dir, as_of)
    run_model_tests(models).write.mode("overwrite").parquet(f"{out}/_tests")
    return spark.createDataFrame(counts, "model string, rows bigint")


def _counts_sql() -> str:
    from lakeshore.plans.common import ENRICHED_CTE, FACTS_CTE, SNAPSHOT_CTES

    return f"WITH {SNAPSHOT_CTES}, {ENRICHED_CTE}, {FACTS_CTE}"


LAKE_SNAPSHOT_SQL = f"""{_counts_sql()}
SELECT 'customers' AS table_name, DATE '2024-07-01' AS snapshot_date, count(*) AS rows FROM c
UNION ALL SELECT 'products', DATE '2024-07-01', count(*) FROM p
UNION ALL SELECT 'shop_orders', DATE '2024-07-01', count(*) FROM o
"""

BATCH_REFRESH_SQL = f"""{_counts_sql()}
SELECT 'orders_enriched' AS table_name, count(*) AS rows FROM enriched
UNION ALL SELECT 'revenue_by_customer', count(*) FROM (SELECT DISTINCT customer_name, country FROM enriched)
UNION ALL SELECT 'revenue_by_category', count(*) FROM (SELECT DISTINCT category FROM enriched)
"""

STAR_REFRESH_SQL = f"""{_counts_sql()}
SELECT 'dim_customer' AS table_name, count(*) AS rows FROM (SELECT DISTINCT customer_name, country FROM enriched
                                                         WHERE customer_name IS NOT NULL AND country IS NOT NULL)
UNION ALL SELECT 'dim_product', count(*) FROM (SELECT DISTINCT product_name, category FROM enriched
                                               WHERE product_name IS NOT NULL AND category IS NOT NULL)
UNION ALL SELECT 'fact_orders', count(*) FROM facts
"""


def _marts_sql() -> str:
    from lakeshore.plans.common import ENRICHED_CTE, SNAPSHOT_CTES
    from lakeshore.plans.warehouse import MARTS_CTES

    return f"""WITH {SNAPSHOT_CTES}, {ENRICHED_CTE}, {MARTS_CTES}
SELECT 'stg_orders_enriched' AS model, count(*) AS rows FROM stg
UNION ALL SELECT 'dim_customer', count(*) FROM mdc
UNION ALL SELECT 'dim_product', count(*) FROM mdp
UNION ALL SELECT 'fact_orders', count(*) FROM mfact
UNION ALL SELECT 'revenue_by_category', count(*) FROM (SELECT DISTINCT p.category FROM mfact f LEFT JOIN mdp p USING (product_key))
UNION ALL SELECT 'revenue_by_customer', count(*) FROM
  (SELECT DISTINCT c.customer_name, c.country FROM mfact f LEFT JOIN mdc c USING (customer_key))
"""


MARTS_REFRESH_SQL = _marts_sql()
