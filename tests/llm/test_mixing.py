import random
from collections import Counter, defaultdict

import pytest

from basketlens.llm import mixing
from basketlens.sources.scratch import materialize
from tests.llm.corpus import create_documents_df, generate_text, collect_records
from tests.support import create_df, collect_sorted_rows

LAYOUT = mixing.MixLayout(block_words=16, shard_blocks=50)

# Sorted by Unicode code point, nulls last.
SOURCES = {"B": 3, "a": 200, "b": 40, "é": 25, "\uffff": 60, "😀": 1, None: 90}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = [source for source, count in SOURCES.items() for _ in range(count)]
    rows = [
        (n, generate_text(n, rng.randrange(1, 60)), source)
        for n, source in enumerate(sources)
    ]
    return [
        *rows,
        rows[5],
        (900, None, "a"),
        (901, " ", "b"),
        (None, generate_text(1, 700), "a"),
    ]


def mixed(docs):
    sizes = mixing.compute_document_sizes(docs)
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_round_robin_weights(sizes, (5, 2, 1))
    )
    runs = materialize(mixing.mix_sources(sizes, targets, LAYOUT))
    return runs, materialize(mixing.count_sampled_words(sizes, targets, runs))


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mixed(create_documents_df(spark, rows))


def count_words_by_source(rows) -> Counter:
    word_counts = Counter()
    for _, text, source in rows:
        word_counts[source] += len((text or "").split())
    return word_counts


def reference_targets(rows) -> dict:
    sizes, weights, capped = (
        count_words_by_source(rows),
        dict(zip(SOURCES, [5, 2, 1] * 3)),
        {},
    )
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        words_per_weight = (sizes.total() - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s in uncapped
            if words_per_weight * uncapped[s] > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: words_per_weight * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_sources_are_sampled_evenly_to_their_targets(mix, rows):
    targets = reference_targets(rows)
    sampled_words = Counter()
    records = collect_records(mix[1])
    assert len(records) == len(rows)
    for row in records:
        source = row["stream"]["source"]
        epochs = round(row["target"]) / row["source_size"]
        assert row["target"] == pytest.approx(targets[source])
        assert (
            int(epochs) * row["size"]
            <= row["taken"]
            <= min(int(epochs) + 1, 3) * row["size"]
        )
        sampled_words[source] += row["taken"]
    assert sampled_words == pytest.approx(targets, abs=0.5)


def test_shards_are_filled_with_contiguous_blocks_from_multiple_sources(mix):
    block_sizes = Counter()
    slots = defaultdict(set)
    sources = defaultdict(set)
    for run in sorted(collect_records(mix[0]), key=lambda run: run["offset"]):
        assert run["offset"] == block_sizes[run["shard"], run["slot"]]
        block_sizes[run["shard"], run["slot"]] += run["length"]
        slots[run["shard"]].add(run["slot"])
        sources[run["shard"]].add(run["source"])
    full_shards = range(len(slots) - 1)
    assert all(
        slots[shard] == set(range(50)) and len(sources[shard]) > 3
        for shard in full_shards
    )
    assert max(block_sizes.values()) == 16 and sum(
        n < 16 for n in block_sizes.values()
    ) <= 3 * len(SOURCES)


def test_mix_is_independent_of_partitioning(spark, mix, rows, set_conf):
    set_conf("spark.sql.shuffle.partitions", "11")
    repartitioned_runs, _ = mixed(create_documents_df(spark, rows[::-1]).repartition(4))
    assert collect_sorted_rows(repartitioned_runs.drop("row")) == collect_sorted_rows(
        mix[0].drop("row")
    )


def test_whole_document_sampling_approximates_targets(spark, mix, rows):
    docs = create_documents_df(spark, rows)
    result = mixing.sample_whole_documents(docs, mix[1])
    sampled_rows = collect_sorted_rows(result.select("doc_id", "text", "source"))
    assert result.columns == docs.columns
    assert all(
        count <= 3 * rows.count(row) for row, count in Counter(sampled_rows).items()
    )
    for source, target in reference_targets(rows).items():
        max_doc_words = 700 if source == "a" else 60
        assert count_words_by_source(sampled_rows)[source] == pytest.approx(
            target, abs=max_doc_words / 2 + 1
        )


def test_source_without_weight_has_zero_target(spark):
    sizes = mixing.compute_document_sizes(
        create_documents_df(spark, [(1, "a b", "x"), (2, "c " * 20, "y")])
    )
    weights = create_df(spark, [("x", 1.0)], "source STRING, weight DOUBLE")
    targets = mixing.compute_source_targets(sizes, weights)
    assert collect_sorted_rows(targets.select("stream.source", "target")) == [
        ("x", 6.0),
        ("y", 0.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_input_without_words_produces_no_runs(spark, rows):
    runs, sampled_words = mixed(create_documents_df(spark, rows))
    assert runs.count() == 0 and collect_sorted_rows(
        sampled_words.select("target", "taken")
    ) == [(0, 0)] * len(rows)
