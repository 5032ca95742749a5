"""Shared helpers for holdout splits, logistic regression, evaluation and model persistence."""

import logging
from collections.abc import Mapping

from pyspark.ml import Model
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketlens.session import run_concurrently
from basketlens.sources.scratch import materialize
from basketlens.sources.store import Store

log = logging.getLogger(__name__)


def holdout_split_sql(id_column: str) -> str:
    """Return SQL for the `held_out` column, which assigns every fifth id to the holdout set."""
    return f"{id_column} % 5 = 0 AS held_out"


def fit_logistic(
    examples: DataFrame, features: Mapping[str, str]
) -> tuple[Model, DataFrame]:
    """Fit a logistic regression and return the model and all rows scored with a `probability`.

    Training uses the rows that have a `label` and are not `held_out`. `features` maps names to SQL
    expressions that must never be null. Iteratively reweighted least squares (IRLS) converges in
    a few passes over the data, whereas gradient methods need dozens.
    """
    feature_exprs = [
        f"CAST({sql} AS DOUBLE) AS {name}" for name, sql in features.items()
    ]
    featurized = materialize(examples.selectExpr("*", *feature_exprs))
    # Add one all-zero example per class so the fit is defined for single-class or empty input.
    dummy_examples = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "id AS label", *(f"0D AS {name}" for name in features)
    )
    training = featurized.filter("label IS NOT NULL AND NOT held_out").select(
        *dummy_examples.columns
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=1e-3, tol=1e-2, predictionCol="probability"
    )
    model = estimator.fit(assembler.transform(training.union(dummy_examples)))
    scored = model.transform(assembler.transform(featurized)).select(
        *examples.columns, "probability"
    )
    return model, scored


def evaluate_holdout(scored: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC, mean probability and mean label of the holdout set.

    Probabilities are binned to four decimal places, so the curve has at most 10,001 points.
    """
    bins = (
        scored.filter("held_out AND label IS NOT NULL")
        .groupBy(expr("round(probability, 4) AS bin"))
        .agg(expr("sum(CAST(label AS DOUBLE)) AS yes"), expr("sum(1D - label) AS no"))
    )
    return bins.selectExpr(
        "*", "sum(no) OVER (ORDER BY bin) - no / 2 AS no_below"
    ).selectExpr(
        "try_divide(sum(yes * no_below), sum(yes) * sum(no)) AS roc_area",
        "sum(bin * (yes + no)) / sum(yes + no) AS mean_probability",
        "sum(yes) / sum(yes + no) AS mean_label",
    )


def save_model(store: Store, model: Model, metrics: DataFrame, **metadata) -> None:
    """Save a model and record its folder, single-row `metrics` and `metadata` in the store."""
    folder = store.new_folder_name("model")
    _, metrics_row = run_concurrently(
        store.spark, [lambda: model.save(f"{store.root}/{folder}"), metrics.first]
    )
    store.commit({}, {"model": folder, "quality": metrics_row.asDict(), **metadata})
    log.info(
        "saved a model in %s with held-out quality %s",
        store.root,
        store.note("quality"),
    )
