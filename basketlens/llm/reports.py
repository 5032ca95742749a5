"""Reports that run each operator on a corpus directory with production settings, one row per item."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from basketlens.llm import (
    credentials,
    minhash,
    personal_data,
    personal_patterns,
    quality,
    recipe,
    sharding,
    simhash,
    toxicity,
    url_rules,
)
from basketlens.llm.recipe import read_table
from basketlens.llm.spans import Pattern, format_spans_sql
from basketlens.sources.scratch import materialize


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate component ID."""
    fingerprints = simhash.fingerprint_documents(
        read_table(spark, data_dir, "documents")
    )
    return simhash.assign_component_ids(fingerprints).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def minhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, by Jaccard similarity of five-word shingles."""
    return minhash.cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main statistics, whether it is kept, and any learned rule it fails."""
    stats = materialize(
        quality.compute_text_statistics(read_table(spark, data_dir, "documents"))
    )
    rules = quality.fit(stats, read_table(spark, data_dir, "labels"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality.apply_quality_rules(stats, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "rule"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document, treating each as a separate repository owned by its source."""
    return credentials.scan(read_table(spark, data_dir, "documents")).selectExpr(
        *_span_summary_sql(credentials.PATTERNS),
        _count_spans_sql("n_live", "s.verdict = 'live'"),
        _count_spans_sql("n_example", "s.verdict = 'example'"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    model = recipe.train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score_documents(docs, model).selectExpr(
        "doc_id", f"{recipe.IS_HOLDOUT} AS held_out", "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict and the site `rule` or `pattern` that determined it."""
    rules = url_rules.create_rule_table(spark, recipe.URL_RULES)
    return url_rules.apply_url_rules(
        read_table(spark, data_dir, "pages"), rules
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "if(kind = 'site', rule, NULL) AS rule",
        "verdict",
        "if(kind = 'pattern', rule, NULL) AS pattern",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's training sequence and its position in that sequence."""
    return recipe.build_packing_plan(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the weighted source mix."""
    sampled = recipe.weighted_mix(read_table(spark, data_dir, "documents"))
    return sampled.select("document.doc_id", "size", "source_size", "target", "taken")


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII detected in each document."""
    docs = read_table(spark, data_dir, "documents")
    findings = personal_data.detect_pii(docs, personal_data.fit(docs))
    return findings.selectExpr(*_span_summary_sql(personal_patterns.PATTERNS))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot.

    Shards are balanced by byte size, so adding a shard would require a full reassignment.
    """
    assignments = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), recipe.NUM_SHARDS
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def _span_summary_sql(patterns: Sequence[Pattern]) -> list[str]:
    """Build SQL expressions for the base spans' per-kind counts and digest, and all spans as text."""
    kinds = [pattern.kind for pattern in patterns if pattern.base]
    return [
        "doc_id",
        *(
            _count_spans_sql(f"n_{kind}", f"s.base AND s.kind = '{kind}'")
            for kind in kinds
        ),
        f"sha2({format_spans_sql('filter(spans, s -> s.base)')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    ]


def _count_spans_sql(name: str, predicate: str) -> str:
    return f"CAST(size(filter(spans, s -> {predicate})) AS BIGINT) AS {name}"
