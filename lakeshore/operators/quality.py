"""Data-quality rules as plain data, evaluated in as few passes as possible.

A suite is a list of ``Rule`` values. ``evaluate`` turns it into one report
DataFrame with one row per rule (per group when ``group_by`` is given):

* every row-level rule (nulls, ranges, allowed values, patterns, row counts,
  freshness) becomes one conditional count inside a single aggregate, so a
  table is scanned once for all of them;
* uniqueness rules become one keyed aggregate each (map-side combined, so a
  hot value costs little);
* reference rules become a left join of the child keys to the distinct
  parent keys.

Rules on a column the table lacks fail without raising.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.timefmt import date_lit


@dataclass(frozen=True)
class Rule:
    """One check.

    kinds and what ``actual`` counts:
      row_count          rows (passes when low <= rows <= high, either bound optional)
      exists             1 when the column is missing, else 0
      not_null           null rows
      non_negative       rows below 0 (nulls pass)
      not_positive       rows at or below 0 (nulls pass); the failures of a positive-amount audit
      between            rows outside [low, high] (nulls pass)
      at_least           rows below low (nulls pass)
      in_set             non-null rows outside ``values``
      distinct_in_set    distinct non-null values outside ``values``
      unique_rows        rows whose non-null value occurs more than once
      unique_values      distinct non-null values occurring twice or more
      duplicates         rows after the first of each value, nulls equal to nulls
      pattern            non-null rows not fully matching regex ``values[0]``
      freshness          days from the newest date to the as-of day (passes when <= high)
      references         non-null rows whose value has no row in parent table
      references_strict  rows whose value is null or has no parent row
      share_unique       non-null rows minus distinct values (passes when the distinct share >= low)
    """

    name: str
    kind: str
    column: str | None = None
    low: object = None
    high: object = None
    values: tuple = field(default_factory=tuple)
    parent: str | None = None
    parent_column: str | None = None


def suite_to_json(name: str, rules: list[Rule]) -> str:
    return json.dumps({"suite": name, "rules": [asdict(r) for r in rules]}, default=str)


def suite_from_json(text: str) -> tuple[str, list[Rule]]:
    doc = json.loads(text)
    rules = []
    for r in doc["rules"]:
        r["values"] = tuple(r.get("values") or ())
        rules.append(Rule(**r))
    return doc["suite"], rules


_ROW_KINDS = {
    "row_count",
    "exists",
    "not_null",
    "non_negative",
    "not_positive",
    "between",
    "at_least",
    "in_set",
    "pattern",
    "freshness",
}


def _row_count_expr(rule: Rule, df: DataFrame, as_of) -> Column:
    c = F.col(rule.column) if rule.column else None
    k = rule.kind
    if k == "row_count":
        return F.count(F.lit(1))
    if k == "exists":
        return F.lit(0 if rule.column in df.columns else 1).cast("bigint")
    if k == "not_null":
        return F.count_if(c.isNull())
    if k == "non_negative":
        return F.count_if(c < 0)
    if k == "not_positive":
        return F.count_if(c <= 0)
    if k == "between":
        outside = F.lit(False)
        if rule.low is not None:
            outside = outside | (c < F.lit(rule.low))
        if rule.high is not None:
            outside = outside | (c > F.lit(rule.high))
        return F.count_if(c.isNotNull() & outside)
    if k == "at_least":
        return F.count_if(c < F.lit(rule.low))
    if k == "in_set":
        return F.count_if(c.isNotNull() & ~c.isin(*rule.values))
    if k == "pattern":
        return F.count_if(c.isNotNull() & ~c.rlike(rule.values[0]))
    if k == "freshness":
        return F.datediff(date_lit(as_of), F.max(F.to_date(c))).cast("bigint")
    raise ValueError(f"not a row-level rule kind: {k}")


def _passes(rule: Rule, actual: Column) -> Column:
    if rule.kind == "row_count":
        ok = F.lit(True)
        if rule.low is not None:
            ok = ok & (actual >= F.lit(rule.low))
        if rule.high is not None:
            ok = ok & (actual <= F.lit(rule.high))
        return ok
    if rule.kind == "freshness":
        return actual.isNotNull() & (actual <= F.lit(rule.high))
    return actual == F.lit(0)


def _missing_column(rule: Rule, df: DataFrame) -> bool:
    return rule.column is not None and rule.kind != "exists" and rule.column not in df.columns


def _keyed_frame(rule: Rule, df: DataFrame, group_by: list[str], parents: dict[str, DataFrame]) -> DataFrame:
    """Rules that need the rows grouped by value: uniqueness and references."""
    c = rule.column
    if rule.kind in ("unique_rows", "unique_values", "duplicates"):
        per_value = df.groupBy(*group_by, c).agg(F.count(F.lit(1)).alias("_n"))
        value = F.col(c)
        if rule.kind == "unique_rows":
            bad = F.when(value.isNotNull() & (F.col("_n") > 1), F.col("_n"))
        elif rule.kind == "unique_values":
            bad = F.when(value.isNotNull() & (F.col("_n") > 1), F.lit(1))
        else:
            bad = F.col("_n") - F.lit(1)
        return per_value.groupBy(*group_by).agg(
            F.coalesce(F.sum(bad), F.lit(0)).cast("bigint").alias("actual")
        )
    if rule.kind in ("references", "references_strict"):
        parent_keys = (
            parents[rule.parent]
            .select(F.col(rule.parent_column).alias("_parent_key"))
            .where(F.col("_parent_key").isNotNull())
            .distinct()
            .withColumn("_found", F.lit(True))
        )
        joined = df.select(*group_by, c).join(
            parent_keys, F.col(c) == F.col("_parent_key"), "left"
        )
        orphan = F.col(c).isNotNull() & F.col("_found").isNull()
        if rule.kind == "references_strict":
            orphan = F.col(c).isNull() | orphan
        return joined.groupBy(*group_by).agg(F.count_if(orphan).cast("bigint").alias("actual"))
    if rule.kind == "share_unique":
        agg = df.groupBy(*group_by).agg(
            F.count(c).alias("_rows"), F.count_distinct(c).alias("_distinct")
        )
        share = F.try_divide(F.col("_distinct"), F.col("_rows"))
        return agg.select(
            *group_by,
            (F.col("_rows") - F.col("_distinct")).cast("bigint").alias("actual"),
            F.coalesce(share >= F.lit(rule.low), F.lit(False)).alias("_passed"),
        )
    if rule.kind == "distinct_in_set":
        value = F.col(c)
        return df.groupBy(*group_by).agg(
            F.count_distinct(F.when(value.isNotNull() & ~value.isin(*rule.values), value))
            .cast("bigint")
            .alias("actual")
        )
    raise ValueError(f"unknown rule kind: {rule.kind}")


def evaluate(
    df: DataFrame,
    rules: list[Rule],
    group_by: list[str] | None = None,
    parents: dict[str, DataFrame] | None = None,
    as_of=None,
) -> DataFrame:
    """Evaluate ``rules`` on ``df``: columns ``*group_by, rule, actual, passed``."""
    group_by = list(group_by or [])
    parents = parents or {}
    row_rules, keyed_rules, missing = [], [], []
    for rule in rules:
        if _missing_column(rule, df):
            missing.append(rule)
        elif rule.kind in _ROW_KINDS:
            row_rules.append(rule)
        else:
            keyed_rules.append(rule)

    parts: list[DataFrame] = []
    if row_rules or missing:
        actuals = [_row_count_expr(r, df, as_of).alias(f"_a{i}") for i, r in enumerate(row_rules)]
        if group_by:
            fused = df.groupBy(*group_by).agg(F.count(F.lit(1)).alias("_rows"), *actuals)
        else:
            fused = df.agg(F.count(F.lit(1)).alias("_rows"), *actuals)
        entries = [
            F.struct(
                F.lit(r.name).alias("rule"),
                F.col(f"_a{i}").cast("bigint").alias("actual"),
                _passes(r, F.col(f"_a{i}")).alias("passed"),
            )
            for i, r in enumerate(row_rules)
        ] + [
            F.struct(
                F.lit(r.name).alias("rule"),
                F.lit(None).cast("bigint").alias("actual"),
                F.lit(False).alias("passed"),
            )
            for r in missing
        ]
        parts.append(
            fused.select(*group_by, F.explode(F.array(*entries)).alias("_r")).select(
                *group_by, "_r.rule", "_r.actual", "_r.passed"
            )
        )
    for rule in keyed_rules:
        frame = _keyed_frame(rule, df, group_by, parents)
        if "_passed" not in frame.columns:
            frame = frame.withColumn("_passed", F.col("actual") == F.lit(0))
        parts.append(
            frame.select(*group_by, F.lit(rule.name).alias("rule"), "actual", F.col("_passed").alias("passed"))
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
