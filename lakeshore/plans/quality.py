"""Data-quality suites over the warehouse, the order batches and the source tables.

Rule sets are plain data (``Rule`` values) evaluated by
``operators.quality.evaluate``; each suite scans its table once for all
row-level rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.money import share_tenths
from lakeshore.functions.timefmt import date_lit
from lakeshore.operators.quality import Rule, evaluate, suite_to_json
from lakeshore.operators.revenue import revenue_by_category as build_by_category
from lakeshore.operators.revenue import revenue_by_customer as build_by_customer
from lakeshore.plans.common import RUN_DATE, SNAPSHOT_CTES, current_sources, enriched
from lakeshore.plans.warehouse import Marts
from lakeshore.session import run_dir, use_platform_settings
from lakeshore.sources.tables import read_table

OPEN_STATUSES = ("pending", "shipped", "delivered")
SOURCE_STATUSES = ("pending", "shipped", "delivered", "cancelled")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------- warehouse checks

def _warehouse_rules():
    return {
        "orders_enriched": [
            Rule("orders_enriched.row_count", "row_count", low=1),
            Rule("orders_enriched.order_id.no_nulls", "not_null", "order_id"),
            Rule("orders_enriched.customer_name.no_nulls", "not_null", "customer_name"),
            Rule("orders_enriched.total_amount.non_negative", "non_negative", "total_amount"),
            Rule("orders_enriched.quantity.non_negative", "non_negative", "quantity"),
            Rule("orders_enriched.status.allowed_values", "in_set", "status", values=OPEN_STATUSES),
            Rule("orders_enriched.order_date.freshness", "freshness", "order_date", high=365),
        ],
        "revenue_by_customer": [
            Rule("revenue_by_customer.row_count", "row_count", low=1),
            Rule("revenue_by_customer.customer_name.no_nulls", "not_null", "customer_name"),
            Rule("revenue_by_customer.total_revenue.non_negative", "non_negative", "total_revenue"),
            Rule("revenue_by_customer.as_of_date.freshness", "freshness", "as_of_date", high=7),
        ],
        "revenue_by_category": [
            Rule("revenue_by_category.row_count", "row_count", low=1),
            Rule("revenue_by_category.category.no_nulls", "not_null", "category"),
            Rule("revenue_by_category.total_revenue.non_negative", "non_negative", "total_revenue"),
        ],
    }


WAREHOUSE_RULES = _warehouse_rules()


def _message(rule: F.Column, actual: F.Column, passed: F.Column) -> F.Column:
    return F.format_string(
        "%s: %s (actual %s)", rule, F.when(passed, F.lit("passed")).otherwise(F.lit("failed")),
        F.coalesce(actual.cast("string"), F.lit("none")),
    )


def dq_warehouse_suite(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Fourteen hand-written checks on enriched orders and both revenue summaries."""
    rows = enriched(spark, data_dir, as_of)
    tables = {
        "orders_enriched": rows,
        "revenue_by_customer": build_by_customer(rows, as_of),
        "revenue_by_category": build_by_category(rows, as_of),
    }
    results = _union([evaluate(tables[t], WAREHOUSE_RULES[t], as_of=as_of) for t in tables])
    return results.select(
        F.col("rule").alias("name"),
        "passed",
        "actual",
        _message(F.col("rule"), F.col("actual"), F.col("passed")).alias("message"),
    )


# ---------------------------------------------------------------- expectation suites

ORDERS_SUITE = [
    Rule("row_count", "row_count", low=1),
    Rule("exists(order_id)", "exists", "order_id"),
    Rule("not_null(order_id)", "not_null", "order_id"),
    Rule("not_null(customer_name)", "not_null", "customer_name"),
    Rule("not_null(total_amount)", "not_null", "total_amount"),
    Rule("between(total_amount)", "between", "total_amount", low=0),
    Rule("between(quantity)", "between", "quantity", low=1),
    Rule("in_set(status)", "in_set", "status", values=OPEN_STATUSES),
    Rule("unique(order_id)", "unique_rows", "order_id"),
]

REVENUE_SUITE = [
    Rule("row_count", "row_count", low=1),
    Rule("not_null(customer_name)", "not_null", "customer_name"),
    Rule("not_null(total_revenue)", "not_null", "total_revenue"),
    Rule("between(total_revenue)", "between", "total_revenue", low=0),
    Rule("between(order_count)", "between", "order_count", low=1),
]


def save_suites(spark: SparkSession, suites: dict[str, list[Rule]], folder: str) -> str:
    """Write each suite as a named JSON rule set (one line per suite) under ``folder``."""
    rows = [(name, suite_to_json(name, rules)) for name, rules in suites.items()]
    spark.createDataFrame(rows, "suite string, rules string").coalesce(1).write.mode("overwrite").json(folder)
    return folder


def dq_expectation_suites(spark: SparkSession, data_dir: str, as_of=RUN_DATE, save_to: str | None = None) -> DataFrame:
    """Two saved suites, nine rules on enriched orders and five on customer revenue, with per-rule results."""
    rows = enriched(spark, data_dir, as_of)
    save_suites(
        spark,
        {"orders_suite": ORDERS_SUITE, "revenue_suite": REVENUE_SUITE},
        save_to or run_dir(spark, "expectation_suites"),
    )
    parts = [
        evaluate(rows, ORDERS_SUITE).withColumn("suite", F.lit("orders_suite")),
        evaluate(build_by_customer(rows, as_of), REVENUE_SUITE).withColumn("suite", F.lit("revenue_suite")),
    ]
    return _union(parts).select(
        "suite", "rule", F.col("passed").alias("success"), F.col("actual").alias("unexpected")
    )


# ---------------------------------------------------------------- order batches

BATCH_SUITE = [
    Rule("exists_order_id", "exists", "order_id"),
    Rule("exists_customer_id", "exists", "customer_id"),
    Rule("exists_amount", "exists", "amount"),
    Rule("exists_processed_timestamp", "exists", "processed_timestamp"),
    Rule("not_null_order_id", "not_null", "order_id"),
    Rule("not_null_customer_id", "not_null", "customer_id"),
    Rule("not_null_amount", "not_null", "amount"),
    Rule("amount_between", "between", "amount", low=0.01, high=100000),
    Rule("customer_id_min", "at_least", "customer_id", low=1),
    Rule("order_id_unique", "unique_rows", "order_id"),
    Rule("row_count_between", "row_count", low=1, high=1_000_000),
]

FALLBACK_SUITE = [
    Rule("null_order_id", "not_null", "order_id"),
    Rule("amount_not_positive", "not_positive", "amount"),
    Rule("customer_id_below_1", "at_least", "customer_id", low=1),
    Rule("duplicate_order_id", "duplicates", "order_id"),
]


def validate_batches(batches: DataFrame) -> DataFrame:
    """The eleven batch rules evaluated per batch_id: batch_id, rule, passed, unexpected."""
    return evaluate(batches, BATCH_SUITE, group_by=["batch_id"]).select(
        "batch_id", "rule", "passed", F.col("actual").alias("unexpected")
    )


def dq_batch_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eleven-rule validation of each order batch."""
    use_platform_settings(spark)
    return validate_batches(read_table(spark, data_dir, "order_batches"))


def dq_batch_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-rule fallback validation of each order batch; repeated null ids count as duplicates."""
    use_platform_settings(spark)
    res = evaluate(read_table(spark, data_dir, "order_batches"), FALLBACK_SUITE, group_by=["batch_id"])
    per_batch = Window.partitionBy("batch_id")
    return res.select(
        "batch_id",
        "rule",
        F.col("actual").alias("failing"),
        "passed",
        F.min(F.col("passed").cast("int")).over(per_batch).cast("boolean").alias("batch_passed"),
    )


def batch_verdicts(batches: DataFrame) -> DataFrame:
    """One row per batch: batch_id, rows, accepted, failed_rules (ascending, empty when accepted)."""
    results = validate_batches(batches)
    return results.groupBy("batch_id").agg(
        F.max(F.when(F.col("rule") == "row_count_between", F.col("unexpected"))).alias("rows"),
        F.bool_and("passed").alias("accepted"),
        F.array_sort(F.collect_list(F.when(~F.col("passed"), F.col("rule")))).alias("failed_rules"),
    )


class BatchRefused(RuntimeError):
    """Raised after a gate run that refused batches; names every failed rule."""


def admit_batches(batches: DataFrame, staging_path: str, quarantine_path: str, raise_on_refusal: bool = True) -> DataFrame:
    """Validate every batch first, then stage the accepted ones unchanged and quarantine the refused ones whole.

    The verdicts (one row per batch) are materialised before any write.
    Refused batches' rows go to the quarantine with their failed rules and are
    never staged; a run that refuses every batch writes nothing to staging.
    Returns the verdicts, or raises one error naming every failed rule.
    """
    verdicts = batch_verdicts(batches).checkpoint(eager=True)
    accepted = batches.join(verdicts.where("accepted").select("batch_id"), "batch_id", "left_semi").select(batches.columns)
    refused = batches.join(verdicts.where(~F.col("accepted")).select("batch_id", "failed_rules"), "batch_id")
    summary = verdicts.agg(
        F.count_if("accepted").alias("accepted"),
        F.count_if(~F.col("accepted")).alias("refused"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("failed_rules")))).alias("rules"),
    ).first()
    if summary.accepted > 0:
        accepted.write.mode("overwrite").parquet(staging_path)
    if summary.refused > 0:
        refused.write.mode("overwrite").parquet(quarantine_path)
        if raise_on_refusal:
            raise BatchRefused(
                f"{summary.refused} order batches refused; failed rules: {', '.join(summary.rules)}"
            )
    return verdicts


def dq_gate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Admit only batches that pass every batch rule; stage them, quarantine the rest; verdict per batch."""
    use_platform_settings(spark)
    out = out_dir or run_dir(spark, "batch_gate")
    return admit_batches(
        read_table(spark, data_dir, "order_batches"), f"{out}/staging", f"{out}/quarantine", raise_on_refusal=False
    )


# ---------------------------------------------------------------- model tests

def _model_rules(model: str, spec: list[tuple]) -> list[Rule]:
    rules = []
    for column, test, *extra in spec:
        name = f"{model}.{column}.{test}" if column else f"{model}.{test}"
        if test == "not_null":
            rules.append(Rule(name, "not_null", column))
        elif test == "unique":
            rules.append(Rule(name, "unique_values", column))
        elif test == "accepted_values":
            rules.append(Rule(name, "distinct_in_set", column, values=OPEN_STATUSES))
        elif test == "relationships":
            rules.append(Rule(name, "references", column, parent=extra[0], parent_column=column))
        elif test == "assert_positive_amounts":
            rules.append(Rule(name, "not_positive", "total_amount"))
    return rules


_ORDER_MODEL_TESTS = [
    ("order_id", "not_null"),
    ("order_id", "unique"),
    ("customer_name", "not_null"),
    ("total_amount", "not_null"),
    ("status", "accepted_values"),
]

MODEL_TESTS = {
    "orders_enriched": _model_rules("orders_enriched", _ORDER_MODEL_TESTS),
    "stg_orders_enriched": _model_rules("stg_orders_enriched", _ORDER_MODEL_TESTS),
    "dim_customer": _model_rules(
        "dim_customer", [("customer_key", "not_null"), ("customer_key", "unique"), ("customer_name", "not_null")]
    ),
    "dim_product": _model_rules(
        "dim_product", [("product_key", "not_null"), ("product_key", "unique"), ("product_name", "not_null")]
    ),
    "fact_orders": _model_rules(
        "fact_orders",
        [
            ("order_id", "not_null"),
            ("order_id", "unique"),
            ("customer_key", "not_null"),
            ("customer_key", "relationships", "dim_customer"),
            ("product_key", "not_null"),
            ("product_key", "relationships", "dim_product"),
            ("total_amount", "not_null"),
            (None, "assert_positive_amounts"),
        ],
    ),
    "revenue_by_category": _model_rules("revenue_by_category", [("category", "not_null"), ("category", "unique")]),
    "revenue_by_customer": _model_rules(
        "revenue_by_customer", [("customer_name", "not_null"), ("customer_name", "unique")]
    ),
}


def run_model_tests(models: dict[str, DataFrame]) -> DataFrame:
    """The model tests over built models: test, failures, passed."""
    parents = {"dim_customer": models["dim_customer"], "dim_product": models["dim_product"]}
    parts = [evaluate(models[m], MODEL_TESTS[m], parents=parents) for m in MODEL_TESTS]
    return _union(parts).select(F.col("rule").alias("test"), F.col("actual").alias("failures"), "passed")


def model_inputs(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> dict[str, DataFrame]:
    marts = Marts(spark, data_dir, as_of)
    return {
        "orders_enriched": marts.enriched,
        "stg_orders_enriched": marts.staging,
        "dim_customer": marts.dim_customer,
        "dim_product": marts.dim_product,
        "fact_orders": marts.fact,
        "revenue_by_category": marts.revenue_by_category(),
        "revenue_by_customer": marts.revenue_by_customer(),
    }


def dq_model_tests(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """The 28 model tests on enriched orders, staging and the marts."""
    return run_model_tests(model_inputs(spark, data_dir, as_of))


# ---------------------------------------------------------------- source constraints

SOURCE_CONSTRAINTS = {
    "customers": [
        Rule("customers.name.not_null", "not_null", "name"),
        Rule("customers.email.not_null", "not_null", "email"),
        Rule("customers.country.not_null", "not_null", "country"),
        Rule("customers.created_at.not_null", "not_null", "created_at"),
        Rule("customers.email.unique", "unique_rows", "email"),
    ],
    "products": [
        Rule("products.name.not_null", "not_null", "name"),
        Rule("products.category.not_null", "not_null", "category"),
        Rule("products.unit_price.not_null", "not_null", "unit_price"),
        Rule("products.created_at.not_null", "not_null", "created_at"),
    ],
    "shop_orders": [
        Rule("shop_orders.customer_id.not_null", "not_null", "customer_id"),
        Rule("shop_orders.product_id.not_null", "not_null", "product_id"),
        Rule("shop_orders.quantity.not_null", "not_null", "quantity"),
        Rule("shop_orders.unit_price.not_null", "not_null", "unit_price"),
        Rule("shop_orders.total_amount.not_null", "not_null", "total_amount"),
        Rule("shop_orders.status.not_null", "not_null", "status"),
        Rule("shop_orders.order_date.not_null", "not_null", "order_date"),
        Rule("shop_orders.customer_id.references", "references", "customer_id", parent="customers", parent_column="customer_id"),
        Rule("shop_orders.product_id.references", "references", "product_id", parent="products", parent_column="product_id"),
        Rule("shop_orders.status.allowed", "in_set", "status", values=SOURCE_STATUSES),
    ],
}


def dq_source_constraints(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """The source tables' declared constraints checked on their current snapshots."""
    orders, customers, products = current_sources(spark, data_dir, as_of)
    tables = {"customers": customers, "products": products, "shop_orders": orders}
    parts = [evaluate(tables[t], SOURCE_CONSTRAINTS[t], parents=tables) for t in SOURCE_CONSTRAINTS]
    return _union(parts).select(F.col("rule").alias("constraint_name"), F.col("actual").alias("violations"))


def dq_references(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Orphan counts of both order foreign keys, with null ids counted (strict) and ignored."""
    orders, customers, products = current_sources(spark, data_dir, as_of)
    parents = {"customers": customers, "products": products}
    parts = []
    for column, parent in (("customer_id", "customers"), ("product_id", "products")):
        rules = [
            Rule("strict", "references_strict", column, parent=parent, parent_column=column),
            Rule("lenient", "references", column, parent=parent, parent_column=column),
        ]
        res = evaluate(orders, rules, parents=parents)
        parts.append(
            res.groupBy().agg(
                F.lit(f"shop_orders.{column}").alias("child"),
                F.lit(f"{parent}.{column}").alias("parent"),
                F.max(F.when(F.col("rule") == "strict", F.col("actual"))).alias("orphans_strict"),
                F.max(F.when(F.col("rule") == "lenient", F.col("actual"))).alias("orphans"),
            )
        )
    return _union(parts).select(
        "child",
        "parent",
        "orphans_strict",
        "orphans",
        (F.col("orphans_strict") == 0).alias("passed_strict"),
        (F.col("orphans") == 0).alias("passed"),
    )


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids repeated across the order batches, with the batches involved.

    Distinct (order_id, batch_id) pairs are formed first (map-side combined),
    so a repeated id's batch list is built from distinct pairs only.
    """
    use_platform_settings(spark)
    batches = read_table(spark, data_dir, "order_batches").where(F.col("order_id").isNotNull())
    counts = batches.groupBy("order_id").agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1")
    pairs = batches.select("order_id", "batch_id").distinct()
    lists = pairs.join(counts.select("order_id"), "order_id", "left_semi").groupBy("order_id").agg(
        F.array_sort(F.collect_list("batch_id")).alias("batches")
    )
    return counts.join(lists, "order_id", "inner").select("order_id", "occurrences", "batches")


def dq_freshness(spark: SparkSession, data_dir: str, as_of=RUN_DATE, max_age_days: int = 2) -> DataFrame:
    """Newest extract day of each source table and whether it is recent enough."""
    use_platform_settings(spark)
    parts = []
    for name in ("shop_orders", "customers", "products"):
        newest = read_table(spark, data_dir, name).agg(F.max(F.to_date("extracted_at")).alias("newest"))
        parts.append(newest.select(F.lit(name).alias("table_name"), "newest"))
    age = F.datediff(date_lit(as_of), F.col("newest"))
    return _union(parts).select(
        "table_name",
        "newest",
        age.cast("int").alias("age_days"),
        F.coalesce(age <= F.lit(max_age_days), F.lit(False)).alias("passed"),
    )


# An address: non-@, non-space characters, '@', then dot-joined labels of
# letters, digits or '-' with at least one dot.
EMAIL_PATTERN = r"^[^@\s]+@[\p{L}\p{Nd}-]+(\.[\p{L}\p{Nd}-]+)+$"


def dq_extra_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email pattern, records out never above records in, and the distinct share of batch order ids."""
    use_platform_settings(spark)
    email = F.col("email")
    emails = read_table(spark, data_dir, "customers").agg(
        F.lit("customers.email.pattern").alias("rule"),
        F.count(email).alias("checked"),
        F.count_if(email.isNotNull() & ~email.rlike(EMAIL_PATTERN)).alias("failing"),
    )
    edges = read_table(spark, data_dir, "lineage_edges").agg(
        F.lit("lineage_edges.records_out_le_in").alias("rule"),
        F.count_if(F.col("records_in").isNotNull() & F.col("records_out").isNotNull()).alias("checked"),
        F.count_if(F.col("records_out") > F.col("records_in")).alias("failing"),
    )
    first_two = emails.unionByName(edges).select(
        "rule",
        "checked",
        "failing",
        F.try_divide(F.col("failing"), F.col("checked")).alias("ratio"),
        (F.col("failing") == 0).alias("passed"),
    )
    ids = read_table(spark, data_dir, "order_batches").agg(
        F.count("order_id").alias("checked"), F.count_distinct("order_id").alias("_distinct")
    )
    share = F.try_divide(F.col("_distinct"), F.col("checked"))
    third = ids.select(
        F.lit("order_batches.order_id.unique_share").alias("rule"),
        "checked",
        (F.col("checked") - F.col("_distinct")).alias("failing"),
        share.alias("ratio"),
        F.coalesce(share >= F.lit(0.99), F.lit(False)).alias("passed"),
    )
    return first_two.unionByName(third)


def dq_report(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Rules evaluated, passed and failed per suite, with the success percentage."""
    results = _union(
        [
            dq_warehouse_suite(spark, data_dir, as_of).select(F.lit("warehouse").alias("suite"), "passed"),
            dq_expectation_suites(spark, data_dir, as_of).select("suite", F.col("success").alias("passed")),
            dq_batch_suite(spark, data_dir).select(F.lit("batch").alias("suite"), "passed"),
            dq_batch_fallback(spark, data_dir).select(F.lit("batch_fallback").alias("suite"), "passed"),
        ]
    )
    agg = results.groupBy("suite").agg(
        F.count(F.lit(1)).alias("evaluated"), F.count_if(F.col("passed")).alias("passed")
    )
    return agg.select(
        "suite",
        "evaluated",
        "passed",
        (F.col("evaluated") - F.col("passed")).alias("failed"),
        share_tenths(F.col("passed"), F.col("evaluated")).alias("success_percent"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_BATCH_RULE_ROWS = """
g AS (SELECT batch_id, count(*) AS n,
             count(*) FILTER (WHERE order_id IS NULL) AS null_order,
             count(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
             count(*) FILTER (WHERE amount IS NULL) AS null_amount,
             count(*) FILTER (WHERE amount < 0.01 OR amount > 100000) AS bad_amount,
             count(*) FILTER (WHERE customer_id < 1) AS low_customer
      FROM order_batches GROUP BY batch_id),
dup AS (SELECT batch_id, CAST(coalesce(sum(CASE WHEN order_id IS NOT NULL AND k > 1 THEN k END), 0) AS BIGINT) AS dup_rows
        FROM (SELECT batch_id, order_id, count(*) AS k FROM order_batches GROUP BY 1, 2) GROUP BY 1),
res AS (
  SELECT g.batch_id, r.rule, r.unexpected, r.ok AS passed
  FROM g JOIN dup USING (batch_id),
  LATERAL (VALUES
    ('exists_order_id', 0, true), ('exists_customer_id', 0, true), ('exists_amount', 0, true),
    ('exists_processed_timestamp', 0, true),
    ('not_null_order_id', g.null_order, g.null_order = 0),
    ('not_null_customer_id', g.null_customer, g.null_customer = 0),
    ('not_null_amount', g.null_amount, g.null_amount = 0),
    ('amount_between', g.bad_amount, g.bad_amount = 0),
    ('customer_id_min', g.low_customer, g.low_customer = 0),
    ('order_id_unique', dup.dup_rows, dup.dup_rows = 0),
    ('row_count_between', g.n, g.n BETWEEN 1 AND 1000000)) AS r(rule, unexpected, ok))
"""

DQ_BATCH_SUITE_SQL = f"""
WITH {_BATCH_RULE_ROWS}
SELECT batch_id, rule, passed, CAST(unexpected AS BIGINT) AS unexpected FROM res
"""

DQ_GATE_SQL = f"""
WITH {_BATCH_RULE_ROWS}
SELECT batch_id, CAST(max(CASE WHEN rule = 'row_count_between' THEN unexpected END) AS BIGINT) AS rows,
       bool_and(passed) AS accepted,
       coalesce(list_sort(list(rule) FILTER (WHERE NOT passed)), []) AS failed_rules
FROM res GROUP BY batch_id
"""

DQ_BATCH_FALLBACK_SQL = """
WITH g AS (SELECT batch_id,
                  count(*) FILTER (WHERE order_id IS NULL) AS a,
                  count(*) FILTER (WHERE amount <= 0) AS b,
                  count(*) FILTER (WHERE customer_id < 1) AS c
           FROM order_batches GROUP BY batch_id),
d AS (SELECT batch_id, CAST(sum(k - 1) AS BIGINT) AS dup
      FROM (SELECT batch_id, order_id, count(*) AS k FROM order_batches GROUP BY 1, 2) GROUP BY 1),
r AS (SELECT g.batch_id, x.rule, CAST(x.failing AS BIGINT) AS failing, x.failing = 0 AS passed
      FROM g JOIN d USING (batch_id),
      LATERAL (VALUES ('null_order_id', g.a), ('amount_not_positive', g.b),
                      ('customer_id_below_1', g.c), ('duplicate_order_id', d.dup)) AS x(rule, failing))
SELECT batch_id, rule, failing, passed, bool_and(passed) OVER (PARTITION BY batch_id) AS batch_passed FROM r
"""

DQ_UNIQUE_SQL = """
SELECT order_id, count(*) AS occurrences, list_sort(list(DISTINCT batch_id)) AS batches
FROM order_batches WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""

DQ_FRESHNESS_SQL = """
WITH t AS (
  SELECT 'shop_orders' AS table_name, max(CAST(extracted_at AS DATE)) AS newest FROM shop_orders
  UNION ALL SELECT 'customers', max(CAST(extracted_at AS DATE)) FROM customers
  UNION ALL SELECT 'products', max(CAST(extracted_at AS DATE)) FROM products)
SELECT table_name, newest, CAST(DATE '2024-07-01' - newest AS INTEGER) AS age_days,
       coalesce(DATE '2024-07-01' - newest <= 2, false) AS passed
FROM t
"""

DQ_REFERENCES_SQL = f"""
WITH {SNAPSHOT_CTES},
r AS (
  SELECT 'shop_orders.customer_id' AS child, 'customers.customer_id' AS parent,
         count(*) FILTER (WHERE o.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM c WHERE c.customer_id = o.customer_id)) AS orphans_strict,
         count(*) FILTER (WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM c WHERE c.customer_id = o.customer_id)) AS orphans
  FROM o
  UNION ALL
  SELECT 'shop_orders.product_id', 'products.product_id',
         count(*) FILTER (WHERE o.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM p WHERE p.product_id = o.product_id)),
         count(*) FILTER (WHERE o.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM p WHERE p.product_id = o.product_id))
  FROM o)
SELECT child, parent, orphans_strict, orphans, orphans_strict = 0 AS passed_strict, orphans = 0 AS passed FROM r
"""

DQ_SOURCE_CONSTRAINTS_SQL = f"""
WITH {SNAPSHOT_CTES}
SELECT 'customers.name.not_null' AS constraint_name, count(*) FILTER (WHERE name IS NULL) AS violations FROM c
UNION ALL SELECT 'customers.email.not_null', count(*) FILTER (WHERE email IS NULL) FROM c
UNION ALL SELECT 'customers.country.not_null', count(*) FILTER (WHERE country IS NULL) FROM c
UNION ALL SELECT 'customers.created_at.not_null', count(*) FILTER (WHERE created_at IS NULL) FROM c
UNION ALL SELECT 'customers.email.unique', coalesce(sum(k) FILTER (WHERE k > 1), 0)
          FROM (SELECT email, count(*) AS k FROM c WHERE email IS NOT NULL GROUP BY email)
UNION ALL SELECT 'products.name.not_null', count(*) FILTER (WHERE name IS NULL) FROM p
UNION ALL SELECT 'products.category.not_null', count(*) FILTER (WHERE category IS NULL) FROM p
UNION ALL SELECT 'products.unit_price.not_null', count(*) FILTER (WHERE unit_price IS NULL) FROM p
UNION ALL SELECT 'products.created_at.not_null', count(*) FILTER (WHERE created_at IS NULL) FROM p
UNION ALL SELECT 'shop_orders.customer_id.not_null', count(*) FILTER (WHERE customer_id IS NULL) FROM o
UNION ALL SELECT 'shop_orders.product_id.not_null', count(*) FILTER (WHERE product_id IS NULL) FROM o
UNION ALL SELECT 'shop_orders.quantity.not_null', count(*) FILTER (WHERE quantity IS NULL) FROM o
UNION ALL SELECT 'shop_orders.unit_price.not_null', count(*) FILTER (WHERE unit_price IS NULL) FROM o
UNION ALL SELECT 'shop_orders.total_amount.not_null', count(*) FILTER (WHERE total_amount IS NULL) FROM o
UNION ALL SELECT 'shop_orders.status.not_null', count(*) FILTER (WHERE status IS NULL) FROM o
UNION ALL SELECT 'shop_orders.order_date.not_null', count(*) FILTER (WHERE order_date IS NULL) FROM o
UNION ALL SELECT 'shop_orders.customer_id.references',
          count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM c)) FROM o
UNION ALL SELECT 'shop_orders.product_id.references',
          count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM p)) FROM o
UNION ALL SELECT 'shop_orders.status.allowed',
          count(*) FILTER (WHERE status NOT IN ('pending', 'shipped', 'delivered', 'cancelled')) FROM o
"""

DQ_EXTRA_RULES_SQL = """
SELECT 'customers.email.pattern' AS rule, count(email) AS checked,
       count(*) FILTER (WHERE email IS NOT NULL AND NOT regexp_full_match(email, '[^@\\s]+@[\\p{L}\\p{Nd}-]+(\\.[\\p{L}\\p{Nd}-]+)+')) AS failing,
       failing / checked AS ratio, failing = 0 AS passed
FROM customers
UNION ALL
SELECT rule, checked, failing, failing / checked, failing = 0
FROM (SELECT 'lineage_edges.records_out_le_in' AS rule,
             count(*) FILTER (WHERE records_in IS NOT NULL AND records_out IS NOT NULL) AS checked,
             count(*) FILTER (WHERE records_out > records_in) AS failing
      FROM lineage_edges)
UNION ALL
SELECT 'order_batches.order_id.unique_share', count(order_id), count(order_id) - count(DISTINCT order_id),
       count(DISTINCT order_id) / count(order_id), count(DISTINCT order_id) / count(order_id) >= 0.99
FROM order_batches
"""


def _reference_sql():
    from lakeshore.plans.common import ENRICHED_CTE
    from lakeshore.plans.warehouse import MARTS_CTES

    base = f"WITH {SNAPSHOT_CTES}, {ENRICHED_CTE}, {MARTS_CTES}"
    expectations = """
rbc AS (SELECT customer_name, country, count(*) AS order_count, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue
        FROM enriched GROUP BY customer_name, country),
oe AS (SELECT count(*) AS n, count(*) FILTER (WHERE order_id IS NULL) AS a, count(*) FILTER (WHERE customer_name IS NULL) AS b,
              count(*) FILTER (WHERE total_amount IS NULL) AS c, count(*) FILTER (WHERE total_amount < 0) AS d,
              count(*) FILTER (WHERE quantity < 1) AS e,
              count(*) FILTER (WHERE status NOT IN ('pending', 'shipped', 'delivered')) AS f FROM enriched),
ou AS (SELECT coalesce(sum(k) FILTER (WHERE k > 1), 0) AS u
       FROM (SELECT order_id, count(*) AS k FROM enriched WHERE order_id IS NOT NULL GROUP BY order_id)),
rc AS (SELECT count(*) AS n, count(*) FILTER (WHERE customer_name IS NULL) AS a, count(*) FILTER (WHERE total_revenue IS NULL) AS b,
              count(*) FILTER (WHERE total_revenue < 0) AS c, count(*) FILTER (WHERE order_count < 1) AS d FROM rbc),
expectations AS (
  SELECT 'orders_suite' AS suite, r.rule, r.ok AS success, CAST(r.k AS BIGINT) AS unexpected FROM oe, ou,
  LATERAL (VALUES ('row_count', oe.n >= 1, oe.n), ('exists(order_id)', true, 0), ('not_null(order_id)', oe.a = 0, oe.a),
                  ('not_null(customer_name)', oe.b = 0, oe.b), ('not_null(total_amount)', oe.c = 0, oe.c),
                  ('between(total_amount)', oe.d = 0, oe.d), ('between(quantity)', oe.e = 0, oe.e),
                  ('in_set(status)', oe.f = 0, oe.f), ('unique(order_id)', ou.u = 0, ou.u)) AS r(rule, ok, k)
  UNION ALL
  SELECT 'revenue_suite', r.rule, r.ok, CAST(r.k AS BIGINT) FROM rc,
  LATERAL (VALUES ('row_count', rc.n >= 1, rc.n), ('not_null(customer_name)', rc.a = 0, rc.a),
                  ('not_null(total_revenue)', rc.b = 0, rc.b), ('between(total_revenue)', rc.c = 0, rc.c),
                  ('between(order_count)', rc.d = 0, rc.d)) AS r(rule, ok, k))
"""

    def not_null(model, table, column):
        return f"SELECT '{model}.{column}.not_null' AS test, count(*) FILTER (WHERE {column} IS NULL) AS failures FROM {table}"

    def unique(model, table, column):
        return (
            f"SELECT '{model}.{column}.unique', count(*) FROM (SELECT {column} FROM {table} "
            f"WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1)"
        )

    def accepted(model, table):
        return (
            f"SELECT '{model}.status.accepted_values', count(DISTINCT status) FILTER "
            f"(WHERE status NOT IN ('pending', 'shipped', 'delivered')) FROM {table}"
        )

    def relationship(column, parent):
        return (
            f"SELECT 'fact_orders.{column}.relationships', count(*) FILTER (WHERE {column} IS NOT NULL AND "
            f"{column} NOT IN (SELECT {column} FROM {parent})) FROM mfact"
        )

    parts = []
    for model, table in (("orders_enriched", "enriched"), ("stg_orders_enriched", "stg")):
        parts += [not_null(model, table, "order_id"), unique(model, table, "order_id"),
                  not_null(model, table, "customer_name"), not_null(model, table, "total_amount"), accepted(model, table)]
    parts += [not_null("dim_customer", "mdc", "customer_key"), unique("dim_customer", "mdc", "customer_key"),
              not_null("dim_customer", "mdc", "customer_name"),
              not_null("dim_product", "mdp", "product_key"), unique("dim_product", "mdp", "product_key"),
              not_null("dim_product", "mdp", "product_name"),
              not_null("fact_orders", "mfact", "order_id"), unique("fact_orders", "mfact", "order_id"),
              not_null("fact_orders", "mfact", "customer_key"), relationship("customer_key", "mdc"),
              not_null("fact_orders", "mfact", "product_key"), relationship("product_key", "mdp"),
              not_null("fact_orders", "mfact", "total_amount"),
              "SELECT 'fact_orders.assert_positive_amounts', count(*) FILTER (WHERE total_amount <= 0) FROM mfact",
              not_null("revenue_by_category", "mrc", "category"), unique("revenue_by_category", "mrc", "category"),
              not_null("revenue_by_customer", "mru", "customer_name"), unique("revenue_by_customer", "mru", "customer_name")]
    marts_revenue = """
mrc AS (SELECT p.category FROM mfact f LEFT JOIN mdp p USING (product_key) GROUP BY p.category),
mru AS (SELECT c.customer_name, c.country FROM mfact f LEFT JOIN mdc c USING (customer_key) GROUP BY c.customer_name, c.country),
tests AS (""" + "\nUNION ALL ".join(parts) + ")"
    expectation_sql = f"{base}, {expectations} SELECT * FROM expectations"
    model_sql = f"{base}, {marts_revenue} SELECT test, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM tests"
    return expectation_sql, model_sql


DQ_EXPECTATION_SUITES_SQL, DQ_MODEL_TESTS_SQL = _reference_sql()


def _report_sql() -> str:
    from lakeshore.plans.common import ENRICHED_CTE

    warehouse = f"""WITH {SNAPSHOT_CTES}, {ENRICHED_CTE},
rbc AS (SELECT customer_name, country, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
               DATE '2024-07-01' AS as_of_date FROM enriched GROUP BY customer_name, country),
rcat AS (SELECT category, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue FROM enriched GROUP BY category),
e AS (SELECT count(*) AS n, count(*) FILTER (WHERE order_id IS NULL) AS a, count(*) FILTER (WHERE customer_name IS NULL) AS b,
             count(*) FILTER (WHERE total_amount < 0) AS c, count(*) FILTER (WHERE quantity < 0) AS d,
             count(*) FILTER (WHERE status NOT IN ('pending', 'shipped', 'delivered')) AS f,
             DATE '2024-07-01' - max(CAST(order_date AS DATE)) AS age FROM enriched),
rc AS (SELECT count(*) AS n, count(*) FILTER (WHERE customer_name IS NULL) AS a,
              count(*) FILTER (WHERE total_revenue < 0) AS b, DATE '2024-07-01' - max(as_of_date) AS age FROM rbc),
rk AS (SELECT count(*) AS n, count(*) FILTER (WHERE category IS NULL) AS a, count(*) FILTER (WHERE total_revenue < 0) AS b FROM rcat)
SELECT passed FROM e, LATERAL (VALUES (e.n >= 1), (e.a = 0), (e.b = 0), (e.c = 0), (e.d = 0), (e.f = 0),
                                      (coalesce(e.age <= 365, false))) AS t(passed)
UNION ALL SELECT passed FROM rc, LATERAL (VALUES (rc.n >= 1), (rc.a = 0), (rc.b = 0), (coalesce(rc.age <= 7, false))) AS t(passed)
UNION ALL SELECT passed FROM rk, LATERAL (VALUES (rk.n >= 1), (rk.a = 0), (rk.b = 0)) AS t(passed)"""
    return f"""
WITH results AS (
  SELECT 'warehouse' AS suite, passed FROM ({warehouse})
  UNION ALL SELECT suite, success FROM ({DQ_EXPECTATION_SUITES_SQL})
  UNION ALL SELECT 'batch', passed FROM ({DQ_BATCH_SUITE_SQL})
  UNION ALL SELECT 'batch_fallback', passed FROM ({DQ_BATCH_FALLBACK_SQL})),
g AS (SELECT suite, count(*) AS evaluated, count(*) FILTER (WHERE passed) AS passed FROM results GROUP BY suite)
SELECT suite, evaluated, passed, evaluated - passed AS failed,
       CAST(((2000 * passed + evaluated) // (2 * evaluated)) / 10 AS DECIMAL(4,1)) AS success_percent
FROM g
"""


DQ_REPORT_SQL = _report_sql()
