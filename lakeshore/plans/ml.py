"""Order-value model jobs: training rows, split, features, fit, scoring, evaluation and the alpha sweep."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators import ml
from lakeshore.plans.common import ENRICHED_CTE, RUN_DATE, SNAPSHOT_CTES, enriched
from lakeshore.session import run_dir

log = logging.getLogger(__name__)

ALPHAS = (0.01, 0.1, 1.0, 10.0)


def ml_training_rows(spark: SparkSession, data_dir: str, as_of=RUN_DATE, report: bool = True) -> DataFrame:
    """Category, country, quantity and amount of enriched orders with an amount and a positive quantity."""
    rows = ml.training_rows(enriched(spark, data_dir, as_of))
    if report:
        low, high = ml.target_range(rows)
        log.info("order value target ranges from %s to %s", low, high)
    return rows


ML_TRAINING_ROWS_SQL = f"""
WITH {SNAPSHOT_CTES}, {ENRICHED_CTE}
SELECT order_id, category, country, quantity, CAST(total_amount AS DOUBLE) AS total_amount
FROM enriched WHERE total_amount IS NOT NULL AND quantity > 0
"""


def ml_split(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """One reproducible 80/20 split of the training rows by order id."""
    return ml.split(ml_training_rows(spark, data_dir, as_of, report=False)).select("order_id", "is_test")


def ml_features(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Feature vectors fitted on and applied to all training rows."""
    rows = ml_training_rows(spark, data_dir, as_of, report=False)
    return ml.features(rows, ml.fit_preprocessing(rows))


def ml_ridge(
    spark: SparkSession, data_dir: str, alpha: float = 1.0, as_of=RUN_DATE, save_to: str | None = None
) -> DataFrame:
    """Fit ridge on all training rows, save the pipeline model, report its coefficients."""
    rows = ml_training_rows(spark, data_dir, as_of, report=False).persist()
    try:
        model, prep = ml.fit_ridge(rows, alpha)
    finally:
        rows.unpersist()
    model.write().overwrite().save(save_to or run_dir(spark, "order_value_model"))
    return spark.createDataFrame(ml.coefficients(model, prep), "feature string, position int, coefficient double")


def ml_predict(spark: SparkSession, data_dir: str, alpha: float = 1.0, as_of=RUN_DATE, model_path: str | None = None) -> DataFrame:
    """Score raw training rows with the saved model, preprocessing included."""
    rows = ml_training_rows(spark, data_dir, as_of, report=False)
    if model_path is None:
        model_path = run_dir(spark, "order_value_model")
        model, _ = ml.fit_ridge(rows, alpha)
        model.write().overwrite().save(model_path)
    loaded = PipelineModel.load(model_path)
    return loaded.transform(rows.select("order_id", *ml.FEATURE_INPUTS)).select("order_id", "prediction")


def _train_test(spark, data_dir, as_of):
    rows = ml.split(ml_training_rows(spark, data_dir, as_of, report=False))
    train = rows.where(~F.col("is_test")).drop("is_test")
    test = rows.where(F.col("is_test")).drop("is_test")
    return train, test


def ml_evaluate(spark: SparkSession, data_dir: str, alpha: float = 1.0, as_of=RUN_DATE) -> DataFrame:
    """Held-out MAE and R squared of a model fitted on the training side only."""
    train, test = _train_test(spark, data_dir, as_of)
    train = train.persist()
    try:
        model, _ = ml.fit_ridge(train, alpha)
    finally:
        train.unpersist()
    return ml.evaluate(model.transform(test))


def ml_sweep(
    spark: SparkSession, data_dir: str, alphas=ALPHAS, as_of=RUN_DATE, save_to: str | None = None
) -> DataFrame:
    """Fit every alpha on one shared split, save every model and record each run."""
    out = save_to or run_dir(spark, "order_value_sweep")
    train, test = _train_test(spark, data_dir, as_of)
    train = train.persist()
    test = test.persist()
    try:
        prep = ml.fit_preprocessing(train)
        train_rows = train.count()
        runs = []
        for alpha in alphas:
            name = f"ridge_alpha={alpha}"
            model, _ = ml.fit_ridge(train, alpha, prep)
            model.write().overwrite().save(f"{out}/models/{name}")
            metrics = ml.evaluate(model.transform(test)).first()
            runs.append((name, float(alpha), list(ml.FEATURE_INPUTS), train_rows, metrics.mae, metrics.r2))
    finally:
        train.unpersist()
        test.unpersist()
    table = spark.createDataFrame(
        runs, "run_name string, alpha double, features array<string>, train_rows bigint, mae double, r2 double"
    )
    table.write.mode("overwrite").parquet(f"{out}/runs")
    return table
