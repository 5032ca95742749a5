"""Predict a product's category from the tokens in its name using naive Bayes.

The model is stored as two tables, so there is no limit on vocabulary size.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketlens.learning.classifier import holdout_split_sql
from basketlens.sources.scratch import materialize
from basketlens.sources.store import Changes, Replace, Store

log = logging.getLogger(__name__)

SMOOTHING = 0.1

_NAME_TOKENS_SQL = (
    r"array_distinct(regexp_extract_all(lower(product_name), '\\p{L}+', 0))"
)


def predict_categories(
    products: DataFrame, aisles: DataFrame, store: Store
) -> DataFrame:
    """Train the model and predict a category for each product whose name has an ASCII letter.

    Predictions are null if there are no training examples.
    """
    known_categories = aisles.selectExpr(
        "category_id", "category_id AS known_category_id"
    )
    named_products = materialize(
        products.filter("product_name RLIKE '[A-Za-z]'")
        .join(known_categories, "category_id", "left")
        .selectExpr(
            "product_id",
            "product_name",
            "known_category_id",
            holdout_split_sql("product_id"),
        )
    )
    store.commit(
        _build_model_tables(
            named_products.filter("known_category_id IS NOT NULL AND NOT held_out")
        )
    )
    predictions = materialize(
        named_products.drop("product_name").join(
            apply_category_model(named_products, store), "product_id", "left"
        )
    )
    metrics = predictions.filter(
        "held_out AND known_category_id IS NOT NULL"
    ).selectExpr(
        "count(*) AS products",
        "avg(if(predicted_category_id = known_category_id, 1, 0)) AS accuracy",
    )
    store.commit({}, {"quality": metrics.first().asDict()})
    log.info(
        "saved a model in %s with held-out quality %s",
        store.root,
        store.note("quality"),
    )
    return predictions


def apply_category_model(products: DataFrame, model_store: Store) -> DataFrame:
    """Return each product's most likely category among those that share a token with its name.

    Products with no known tokens fall back to the most frequent category.
    """
    categories = model_store.read("categories")
    known_tokens = products.selectExpr(
        "product_id", f"explode({_NAME_TOKENS_SQL}) AS word"
    ).join(model_store.read("words"), "word")
    score_sql = "round(prior + words * per_word + evidence, 9)"
    best_categories = (
        known_tokens.selectExpr("*", "count(*) OVER (PARTITION BY product_id) AS words")
        .selectExpr("product_id", "words", "inline(uses)")
        .groupBy("product_id", "words", "category_id")
        .agg(expr("sum(evidence) AS evidence"))
        .join(categories, "category_id")
        .groupBy("product_id")
        .agg(expr(f"min_by(category_id, struct(-{score_sql}, category_id)) AS best"))
    )
    fallback_category = categories.selectExpr(
        "min_by(category_id, struct(-prior, category_id))"
    ).scalar()
    return (
        products.join(best_categories, "product_id", "left")
        .withColumn("largest", fallback_category)
        .selectExpr("product_id", "coalesce(best, largest) AS predicted_category_id")
    )


def _build_model_tables(examples: DataFrame) -> Changes:
    """Build the naive Bayes `words` and `categories` tables in log space.

    `prior` is a category's unnormalized log prior, `per_word` is its baseline log-likelihood for
    any token, and `evidence` is the increase over that baseline for a token seen in the category.
    """
    examples = examples.selectExpr(
        "known_category_id AS category_id", f"{_NAME_TOKENS_SQL} AS words"
    )
    vocabulary = materialize(
        examples.selectExpr("category_id", "explode(words) AS word")
        .groupBy("word", "category_id")
        .agg(expr(f"log1p(count(*) / {SMOOTHING}D) AS evidence"))
        .groupBy("word")
        .agg(expr("collect_list(struct(category_id, evidence)) AS uses"))
    )
    categories = examples.groupBy("category_id").agg(
        expr("ln(count(*)) AS prior"),
        expr(
            f"-ln(sum(size(words)) / {SMOOTHING}D + {vocabulary.count()}) AS per_word"
        ),
    )
    return {"words": Replace(vocabulary), "categories": Replace(categories)}
