"""Order-value regression: training rows, a reproducible split, one-hot features and ridge.

The fitted preprocessing (category and country levels, the quantity mean and
population deviation) is baked into a ``SQLTransformer`` so that
preprocessing and regression save and load as one ``PipelineModel``.
Ridge is MLlib's normal-equation solver (one distributed pass building the
Gram matrix); ``regParam = alpha * stddev_pop(y) / n`` makes its scaled loss
minimise sum (y - x.w - b)^2 + alpha * |w|^2 with an unpenalised intercept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURE_INPUTS = ["category", "country", "quantity"]
LABEL = "total_amount"


def training_rows(enriched: DataFrame) -> DataFrame:
    """Enriched orders with an amount and a positive quantity."""
    return enriched.where(F.col("total_amount").isNotNull() & (F.col("quantity") > 0)).select(
        "order_id", "category", "country", "quantity", F.col("total_amount").cast("double").alias("total_amount")
    )


def target_range(rows: DataFrame) -> tuple[float | None, float | None]:
    r = rows.agg(F.min(LABEL), F.max(LABEL)).first()
    return r[0], r[1]


def split(rows: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``is_test``: a hash of order_id alone decides the side, on any partitioning."""
    bucket = F.pmod(F.xxhash64(F.col("order_id"), F.lit(seed)), F.lit(1_000_000))
    return rows.withColumn("is_test", bucket < F.lit(int(round(test_share * 1_000_000))))


@dataclass
class Preprocessing:
    categories: list
    countries: list
    mean: float
    std: float

    def feature_names(self) -> list[str]:
        def name(prefix, v):
            return f"{prefix}={'null' if v is None else v}"

        return [name("category", v) for v in self.categories] + [name("country", v) for v in self.countries] + [
            "quantity"
        ]


def _levels(rows: DataFrame, column: str) -> list:
    # distinct values of a categorical column in code-point order, null last
    values = rows.select(column).distinct().orderBy(F.col(column).asc_nulls_last()).collect()
    return [r[0] for r in values]


def fit_preprocessing(rows: DataFrame) -> Preprocessing:
    stats = rows.agg(F.avg("quantity"), F.stddev_pop("quantity")).first()
    return Preprocessing(_levels(rows, "category"), _levels(rows, "country"), float(stats[0]), float(stats[1] or 0.0))


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _indicator(column: str, value) -> str:
    test = f"{column} IS NULL" if value is None else f"{column} <=> {_sql_text(value)}"
    return f"CAST({test} AS DOUBLE)"


def preprocessing_stage(prep: Preprocessing) -> SQLTransformer:
    """A transformer adding columns f0..fk: one-hot category, one-hot country, standardised quantity."""
    parts = [_indicator("category", v) for v in prep.categories]
    parts += [_indicator("country", v) for v in prep.countries]
    if prep.std > 0:
        parts.append(f"(CAST(quantity AS DOUBLE) - {prep.mean!r}) / {prep.std!r}")
    else:
        parts.append("CAST(0.0 AS DOUBLE)")
    cols = ", ".join(f"{expr} AS f{i}" for i, expr in enumerate(parts))
    return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")


def feature_pipeline(prep: Preprocessing) -> list:
    width = len(prep.categories) + len(prep.countries) + 1
    return [
        preprocessing_stage(prep),
        VectorAssembler(inputCols=[f"f{i}" for i in range(width)], outputCol="features"),
    ]


def features(rows: DataFrame, prep: Preprocessing) -> DataFrame:
    """order_id and the feature vector as an array of doubles."""
    model = PipelineModel(stages=feature_pipeline(prep))
    return model.transform(rows).select("order_id", vector_to_array("features").alias("features"))


def fit_ridge(train: DataFrame, alpha: float, prep: Preprocessing | None = None) -> tuple[PipelineModel, Preprocessing]:
    """Fit preprocessing (on ``train``) and ridge regression as one pipeline model."""
    prep = prep or fit_preprocessing(train)
    stats = train.agg(F.count(F.lit(1)), F.stddev_pop(LABEL)).first()
    n, sy = stats[0], float(stats[1] or 0.0)
    reg = alpha * sy / n if n else 0.0
    ridge = LinearRegression(
        featuresCol="features",
        labelCol=LABEL,
        predictionCol="prediction",
        regParam=reg,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        solver="normal",
    )
    model = Pipeline(stages=[*feature_pipeline(prep), ridge]).fit(train)
    return model, prep


def coefficients(model: PipelineModel, prep: Preprocessing) -> list[tuple[str, int, float]]:
    lr = model.stages[-1]
    rows = [(name, i, float(c)) for i, (name, c) in enumerate(zip(prep.feature_names(), lr.coefficients))]
    rows.append(("intercept", -1, float(lr.intercept)))
    return rows


def evaluate(scored: DataFrame) -> DataFrame:
    """test_rows, mean absolute error and R squared (4 decimals; R squared null for a constant target)."""
    y, p = F.col(LABEL), F.col("prediction")
    mean_y = F.lit(scored.agg(F.avg(LABEL)).first()[0])
    agg = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(y - p)).alias("mae"),
        F.sum((y - p) * (y - p)).alias("sse"),
        F.sum((y - mean_y) * (y - mean_y)).alias("sst"),
    )
    return agg.select(
        "test_rows",
        F.round("mae", 4).alias("mae"),
        F.when(F.col("sst") > 0, F.round(F.lit(1.0) - F.col("sse") / F.col("sst"), 4)).alias("r2"),
    )
