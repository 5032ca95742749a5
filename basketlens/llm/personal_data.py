"""PII detection and redaction using weak supervision (Ratner et al., 2016).

Patterns generate candidate spans, and format, gazetteer and context labeling functions vote on
each. A single pass counts the vote combinations across the corpus. From those counts,
expectation-maximisation estimates each labeling function's accuracy, and the resulting soft labels
train a span classifier that also uses shape features. The classifier is applied as a SQL
expression, so no Python runs on the executors.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketlens.llm.expressions import let, quoted
from basketlens.llm.personal_patterns import KINDS, LABELING_FUNCTIONS, PATTERNS
from basketlens.llm.spans import find_spans_sql, redact_spans_sql
from basketlens.llm.weak_labels import fit_logistic, fit_label_model

THRESHOLD = 0.5

# Classifier features for a match, in addition to its kind and labeling function votes.
_SHAPE_FEATURES = {
    "long": "length(m.value) > 16",
    "spaced": "contains(m.value, ' ')",
    "opens_sentence": "m.before RLIKE " + quoted(r"(?:^|[.!?\n])\s*\z"),
    "after_colon": "m.before RLIKE " + quoted(r":\s*\z"),
}
FEATURES = (*LABELING_FUNCTIONS, *KINDS, *_SHAPE_FEATURES)


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeling function accuracies and the classifier's feature weights."""

    accuracies: dict[str, float]
    weights: dict[str, float]


def fit(docs: DataFrame) -> SpanModel:
    """Train on all candidate spans in `docs`, collecting only counts of distinct feature vectors."""
    feature_counts = sorted(
        docs.selectExpr(
            f"explode(transform({find_spans_sql(PATTERNS)}, m -> {_features_sql()})) AS features"
        )
        .groupBy("features")
        .count()
        .collect()
    )
    features = np.array([row["features"] for row in feature_counts], float).reshape(
        -1, len(FEATURES)
    )
    counts = np.array([row["count"] for row in feature_counts], float)
    votes, kinds, _ = np.split(
        features,
        [len(LABELING_FUNCTIONS), len(LABELING_FUNCTIONS) + len(KINDS)],
        axis=1,
    )
    label_model = fit_label_model(votes, kinds.argmax(axis=1), counts)
    weights = fit_logistic(features, label_model.beliefs, counts)
    return SpanModel(
        dict(zip(LABELING_FUNCTIONS, label_model.accuracies.tolist())),
        dict(zip(FEATURES, weights.tolist())),
    )


def detect_pii(
    docs: DataFrame, model: SpanModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's `doc_id` and PII `spans`, sorted by kind and then start.

    Each span includes `base` and `probability`. Base spans are always kept; others need at least
    one positive vote and a probability above `threshold`. Spans of different kinds may overlap.
    A null text has no spans.
    """
    return docs.selectExpr("doc_id", f"{_pii_spans_sql(model, threshold)} AS spans")


def redact_pii(
    docs: DataFrame, model: SpanModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]`, preserving all rows, columns and nulls."""
    return docs.withColumn(
        "text", expr(redact_spans_sql(_pii_spans_sql(model, threshold)))
    )


def _features_sql() -> str:
    conditions = [*(f"m.kind = '{kind}'" for kind in KINDS), *_SHAPE_FEATURES.values()]
    return f"array({', '.join([*LABELING_FUNCTIONS.values(), *(f'if({condition}, 1, 0)' for condition in conditions)])})"


def _pii_spans_sql(model: SpanModel, threshold: float) -> str:
    logit_sql = " + ".join(
        f"x[{i}] * {model.weights[name]!r}D" for i, name in enumerate(FEATURES)
    )
    span_sql = f"""named_struct(
        'place', array_position(array({', '.join(map(quoted, KINDS))}), m.kind), 'start', m.start,
        'end', m.end, 'kind', m.kind, 'base', m.base, 'probability', chance)"""
    is_accepted_sql = f"chance > {float(threshold)!r}D AND array_contains(slice(x, 1, {len(LABELING_FUNCTIONS)}), 1)"
    span_or_null_sql = let(
        f"if(m.base OR {is_accepted_sql}, {span_sql}, NULL)",
        x=_features_sql(),
        chance=f"1 / (1 + exp(-({logit_sql})))",
    )
    return f"sort_array(filter(transform({find_spans_sql(PATTERNS)}, m -> {span_or_null_sql}), s -> s IS NOT NULL))"
