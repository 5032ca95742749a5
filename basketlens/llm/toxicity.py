"""A bag-of-subwords toxicity classifier (Joulin et al., 2017; Bojanowski et al., 2017).

Character n-gram embeddings are mean-pooled into word vectors and then into a text vector, which
feeds a linear softmax layer. The embeddings and the softmax layer are trained jointly. A misspelling
not seen in training still shares most of its n-grams with the intended word.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr

from basketlens.llm.subwords import NUM_BUCKETS, Averages, subword_bags
from basketlens.llm.texts import iter_text_batches
from basketlens.operators.parallel import union_all

THRESHOLD = 0.7
DIMENSIONS = 8
TRAINING_STEPS = 30

# Training sample limits per label: a maximum document count and an approximate byte budget.
EXAMPLES_PER_LABEL = 2500
BYTES_PER_LABEL = 12_000_000

_MIN_COUNT = 3
_SMOOTHING = 10
_LEARNING_RATES = {"embeddings": 30.0, "weights": 0.1, "biases": 0.2}
_BATCH_BYTES = 8_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """The `embeddings` of the n-gram `buckets` seen in training, and a two-class softmax layer."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a whole text is toxic. Texts without words use only the biases."""
        # Mean pooling commutes with the linear layer, so executors need only one scalar per bucket.
        bucket_weights = np.zeros(NUM_BUCKETS, np.float32)
        bucket_weights[self.buckets] = self.embeddings @ _label_difference(self.weights)
        bias = float(_label_difference(self.biases))

        @arrow_udf("DOUBLE")
        def toxicity(texts: pa.Array) -> pa.Array:
            bags = map(subword_bags, iter_text_batches(texts, _BATCH_BYTES))
            margins = [
                text_pooling.of(word_pooling.of(bucket_weights))
                for text_pooling, word_pooling in bags
            ]
            return pa.array(_binary_softmax(np.concatenate(margins) + bias))

        return toxicity(text)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = EXAMPLES_PER_LABEL,
    bytes_per_label: int = BYTES_PER_LABEL,
) -> ToxicityModel:
    """Train on a bounded, deterministic sample of the documents whose `labels.toxic` is 0 or 1.

    A document with both labels counts as toxic. If either class has no words, training is skipped
    and every text scores 0.5.
    """
    sample = _sample_training_examples(
        docs, labels, examples_per_label, bytes_per_label
    )
    targets = sample["toxic"].to_numpy().astype(np.float64)
    text_pooling, word_pooling = subword_bags(sample["text"].combine_chunks())
    del sample
    pa.default_memory_pool().release_unused()
    counts = np.stack(
        [
            word_pooling.totals(text_pooling.totals(class_mask))
            for class_mask in (1 - targets, targets)
        ]
    )
    in_vocab = counts.sum(axis=0) >= _MIN_COUNT
    model = ToxicityModel(
        buckets=np.flatnonzero(in_vocab),
        embeddings=np.zeros((in_vocab.sum(), DIMENSIONS), np.float32),
        weights=np.random.default_rng(0)
        .normal(size=(DIMENSIONS, 2))
        .astype(np.float32),
        biases=np.zeros(2, np.float32),
    )
    if counts[:, in_vocab].any(axis=1).all():
        word_pooling, vocab_coverage = word_pooling.restricted(in_vocab)
        _train(
            model,
            text_pooling,
            word_pooling,
            vocab_coverage,
            targets,
            _compute_learning_rate_scales(counts[:, in_vocab]),
        )
    return model


def score_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted`, which is 1 if the score is at least `threshold`."""
    scored = docs.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("predicted", (scored["score"] >= threshold).cast("INT"))


def drop_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    return docs.filter(model.score("text") < threshold)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> pa.Table:
    doc_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("max(toxic) AS toxic"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = union_all(
        doc_labels.filter(f"toxic = {label}")
        .orderBy(expr("xxhash64(doc_id)"))
        .limit(max_examples)
        for label in (0, 1)
    )
    cumulative_bytes = (
        "sum(octet_length(text)) OVER (PARTITION BY toxic ORDER BY xxhash64(doc_id))"
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(expr("coalesce(max(text), '') AS text"))
        .selectExpr("*", f"{cumulative_bytes} - octet_length(text) AS before")
        .filter(f"before < {max_bytes:d}")
        .toArrow()
        .sort_by("doc_id")
    )


def _compute_learning_rate_scales(counts: np.ndarray) -> np.ndarray:
    """Compute each n-gram's learning rate multiplier from its overrepresentation in toxic texts.

    A few words among hundreds can make a text toxic. With a uniform learning rate, the model would
    overfit to the rare, non-toxic words in each example.
    """
    class_fractions = counts.sum(axis=1, keepdims=True) / counts.sum()
    log_nontoxic, log_toxic = np.log(counts / class_fractions + _SMOOTHING)
    log_ratios = np.maximum(log_toxic - log_nontoxic, 0)
    return (log_ratios / max(log_ratios.max(), 1e-9))[:, None] ** 3


def _train(
    model: ToxicityModel,
    text_pooling: Averages,
    word_pooling: Averages,
    vocab_coverage: np.ndarray,
    targets: np.ndarray,
    learning_rate_scales: np.ndarray,
) -> None:
    """Minimize class-balanced cross-entropy with full-batch Adam, updating `model` in place."""
    sample_weights = 0.5 / np.where(targets, targets.sum(), (1 - targets).sum())
    signs = np.array([-1, 1], np.float32)
    learning_rates = _LEARNING_RATES | {
        "embeddings": _LEARNING_RATES["embeddings"] * learning_rate_scales
    }
    first_moments = dict.fromkeys(learning_rates, 0)
    second_moments = dict.fromkeys(learning_rates, 0)
    for step in range(1, TRAINING_STEPS + 1):
        weight_diff = _label_difference(model.weights)
        margins = text_pooling.of(
            word_pooling.of(model.embeddings @ weight_diff) * vocab_coverage
        )
        errors = (
            _binary_softmax(margins + _label_difference(model.biases)) - targets
        ) * sample_weights
        bucket_gradients = word_pooling.back(text_pooling.back(errors) * vocab_coverage)
        gradients = {
            "embeddings": np.outer(bucket_gradients, weight_diff),
            "weights": np.outer(bucket_gradients @ model.embeddings, signs),
            "biases": errors.sum() * signs,
        }
        for name, gradient in gradients.items():
            first_moments[name] = 0.8 * first_moments[name] + 0.2 * gradient
            second_moments[name] = 0.95 * second_moments[name] + 0.05 * gradient**2
            gradient_rms = np.sqrt(second_moments[name] / (1 - 0.95**step)) + 1e-12
            getattr(model, name)[:] -= (
                learning_rates[name]
                * first_moments[name]
                / (1 - 0.8**step)
                / gradient_rms
            )


def _label_difference(per_label: np.ndarray) -> np.ndarray:
    return per_label[..., 1] - per_label[..., 0]


def _binary_softmax(margins: np.ndarray) -> np.ndarray:
    """Return the positive-class probability, given the positive logit minus the negative logit."""
    return 0.5 + 0.5 * np.tanh(margins / 2)
