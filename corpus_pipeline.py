"""From raw documents to packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <corpus> <output>

Each stage consumes the full output of the previous one. All stages except the last preserve their
input columns, including any extra ones, and every stage accepts an empty DataFrame.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from basketlens.llm import mixing, personal_data, recipe, simhash, toxicity
from basketlens.session import build_session
from basketlens.sources.scratch import materialize_with_cleanup, release


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier on the corpus labels and drop the documents it flags."""
    model = recipe.train_toxicity_model(
        docs, recipe.read_table(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic_documents(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the row with the lowest ID (nulls last) in each cluster."""
    return simhash.without_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders, keeping all rows and recomputing non-null `n_chars` values."""
    redacted = personal_data.redact_pii(docs, personal_data.fit(docs))
    if "n_chars" not in docs.columns:
        return redacted
    should_recompute = col("n_chars").isNotNull() & col("text").isNotNull()
    return redacted.withColumn(
        "n_chars", when(should_recompute, length("text")).otherwise(col("n_chars"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the source weights. Upsampled copies keep their ID."""
    return mixing.sample_whole_documents(docs, recipe.weighted_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, pack the pieces, and return the training sequences with their IDs."""
    return recipe.build_training_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
