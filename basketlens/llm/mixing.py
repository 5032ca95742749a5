"""Mixing sources to target weights in fixed-length blocks of words, using built-in Spark SQL.

1. Each source's documents are concatenated in pseudo-random order and split into blocks.
2. Each output shard samples how many of its slots go to each source. The distribution is
   multinomial, conditioned on the totals, so shards vary while the overall mix meets its targets.
3. A source's slots are numbered across shards, and a pseudo-random permutation per source and
   epoch maps each number to a block index. Each epoch samples blocks without replacement.
4. Slots are joined to blocks on that index.

No step globally sorts or collects a source, and the result depends only on the rows and the seed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from basketlens.llm.expressions import quoted
from basketlens.operators.parallel import salted_lookup_join, repartition_for_fanout
from basketlens.operators.ranking import with_cumulative_offset, with_global_rank
from basketlens.sources.scratch import materialize, materialize_with_metrics

_WORD_REGEX = quoted(r"[^\x20\x09-\x0D]+")
_SWAP_ROUNDS = 32
_TICKET_BATCH_SIZE = 4096

# Struct join keys are null-safe: they are compared field by field, with nulls treated as equal.
_STREAM_KEY_SQL = "struct(source) AS stream"
_DOCUMENT_KEY_SQL = "struct(doc_id, xxhash64(source, text) AS version) AS document"


@dataclass(frozen=True)
class MixLayout:
    """Words per block, blocks per output shard, and the seed used for all sampling."""

    block_words: int = 512
    shard_blocks: int = 1024
    seed: int = 0


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each row's word count as `size`. A null source is treated as its own source."""
    word_count_sql = (
        f"CAST(regexp_count(coalesce(text, ''), {_WORD_REGEX}) AS BIGINT) AS size"
    )
    return materialize(
        docs.selectExpr(
            "monotonically_increasing_id() AS row",
            _DOCUMENT_KEY_SQL,
            _STREAM_KEY_SQL,
            word_count_sql,
        )
    )


def assign_round_robin_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `weights`, in code point order, nulls last."""
    sources = sizes.selectExpr(
        "stream.source", "stream.source IS NOT NULL AS named"
    ).distinct()
    weights_sql = ", ".join(f"{float(weight)!r}D" for weight in weights)
    return with_global_rank(sources, "named", "source").selectExpr(
        "source",
        f"array({weights_sql})[CAST((position - 1) % {len(weights)} AS INT)] AS weight",
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, fraction: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Return each source's `source_size` and `target` word count for a mix of `fraction` of all words.

    Targets are capped at `max_epochs` times the source's size, and the excess is redistributed to
    the other sources by weight. A source without a positive weight gets a target of 0.
    """
    source_weights = weights.groupBy(expr(_STREAM_KEY_SQL)).agg(
        expr("CAST(max(weight) AS DOUBLE) AS weight")
    )
    sources, metrics = materialize_with_metrics(
        sizes.groupBy("stream")
        .agg(expr("sum(size) AS source_size"))
        .join(source_weights, "stream", "left")
        .selectExpr("stream", "source_size", "greatest(weight, 0D) AS weight"),
        words="coalesce(sum(source_size), 0)",
    )
    cap_sql = f"{max_epochs:d}D * source_size"
    words_per_weight = 0.0
    while True:
        is_capped_sql = f"{cap_sql} < weight * {words_per_weight!r}D"
        capped_words, uncapped_weight = sources.selectExpr(
            f"sum(if({is_capped_sql}, {cap_sql}, 0))",
            f"sum(if({is_capped_sql}, 0, weight))",
        ).first()
        next_words_per_weight = (
            (fraction * metrics["words"] - capped_words) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            target_sql = f"least({cap_sql}, weight * {words_per_weight!r}D) AS target"
            return sources.selectExpr("stream", "source_size", target_sql)
        words_per_weight = next_words_per_weight


def mix_sources(
    sizes: DataFrame, targets: DataFrame, layout: MixLayout = MixLayout()
) -> DataFrame:
    """Return the mix as segments of `length` words from word `start` of document `row` in `sizes`.

    Each segment is placed at `offset` in the block at `slot` of `shard`. Every source meets its
    target to the nearest word; only its last block of an epoch, or of the mix, can be partial.
    """
    # Force a sort-merge join: Spark would size the slots from the pre-explode counts and broadcast them.
    return (
        _assign_slots(allocate_blocks_to_shards(targets, layout), layout)
        .hint("merge")
        .join(_build_blocks(sizes, layout), ["stream", "block"])
        .filter("offset < words")
        .selectExpr(
            "shard",
            "slot",
            "offset",
            "stream.source",
            "epoch",
            "row",
            "document.doc_id",
            "start",
            "least(length, words - offset) AS length",
        )
    )


def count_sampled_words(
    sizes: DataFrame, targets: DataFrame, segments: DataFrame
) -> DataFrame:
    """Add the source's `source_size` and `target`, and the sampled word count `taken`, to `sizes`."""
    sampled_counts = segments.groupBy("row").agg(expr("sum(length) AS taken"))
    with_targets = salted_lookup_join(sizes, targets, "stream", split_by="row")
    return with_targets.join(sampled_counts, "row", "left").fillna({"taken": 0})


def sample_whole_documents(docs: DataFrame, sampled_counts: DataFrame) -> DataFrame:
    """Repeat each row of `docs` as often as it was sampled, for steps that need whole documents.

    Partially sampled documents are rounded up, largest sampled fraction first, until their source's
    word count is met. The rest are rounded down. Texts without words are never sampled.
    """
    with_remainders = materialize(
        sampled_counts.filter("taken > 0").selectExpr("*", "taken % size AS part")
    )
    source_remainders = with_remainders.groupBy("stream").agg(expr("sum(part) AS owed"))
    fraction_desc_sql = "CAST((0.5 - part / size) * 1.8E19 AS BIGINT)"
    partial_docs = with_cumulative_offset(
        with_remainders.filter("part > 0"),
        "stream",
        fraction_desc_sql,
        "document, row",
        "size",
    )
    rounded_up = salted_lookup_join(
        materialize(partial_docs), source_remainders, "stream", split_by="row"
    ).filter("before + size / 2 <= owed")
    copy_counts = materialize(
        with_remainders.selectExpr("document", "taken DIV size AS copies")
        .union(rounded_up.selectExpr("document", "1L"))
        .groupBy("document")
        .agg(expr("sum(copies) AS copies"))
        .filter("copies > 0")
    )
    # Distribute the copies evenly across duplicate rows (same id, source and text).
    duplicate_count_sql = "count(*) OVER (PARTITION BY document)"
    window_sql = "PARTITION BY document ORDER BY copies"
    row_copies_sql = f"(copies + {duplicate_count_sql} - row_number() OVER ({window_sql})) DIV {duplicate_count_sql}"
    return (
        docs.selectExpr(_DOCUMENT_KEY_SQL, "struct(*) AS content")
        .join(copy_counts, "document")
        .selectExpr("content", f"CAST({row_copies_sql} AS INT) AS own")
        .selectExpr("content", "explode(array_repeat(0, own))")
        .select(col("content.*"))
    )


def allocate_blocks_to_shards(targets: DataFrame, layout: MixLayout) -> DataFrame:
    """Return the `count` of blocks that each `shard` samples from each source.

    Each target block gets a global index (`ticket`), which is randomly permuted to pick its shard.
    """
    block_words = f"{layout.block_words:d}"
    full_epoch_blocks_sql = f"quota DIV source_size * ceil(source_size / {block_words})"
    quotas, metrics = materialize_with_metrics(
        targets.selectExpr(
            "stream", "source_size", "CAST(round(target) AS BIGINT) AS quota"
        )
        .filter("quota > 0")
        .selectExpr(
            "*",
            f"{full_epoch_blocks_sql} + ceil(quota % source_size / {block_words}) AS tickets",
        )
        .selectExpr("*", "0 AS urn"),
        tickets="coalesce(sum(tickets), 1)",
    )
    index_batches = with_cumulative_offset(
        quotas, "urn", "xxhash64(stream)", "stream", "tickets"
    ).selectExpr(
        "stream",
        "source_size",
        "quota",
        "before + tickets - 1 AS last",
        f"explode(sequence(before, before + tickets - 1, {_TICKET_BATCH_SIZE})) AS first",
    )
    index_sql = f"explode(sequence(first, least(first + {_TICKET_BATCH_SIZE - 1}, last))) AS ticket"
    permuted_index_sql = _permute_index_sql(
        "ticket", f"{metrics['tickets']}L", f"{layout.seed:d}"
    )
    return (
        repartition_for_fanout(index_batches, "first")
        .selectExpr("stream", "source_size", "quota", index_sql)
        .selectExpr("*", f"{permuted_index_sql} DIV {layout.shard_blocks:d} AS shard")
        .groupBy("shard", "stream", "source_size", "quota")
        .count()
    )


def _assign_slots(block_counts: DataFrame, layout: MixLayout) -> DataFrame:
    """Assign each shard slot a source `block` and the number of `words` to take from it."""
    block_words = f"{layout.block_words:d}"
    num_blocks_sql = f"ceil(source_size / {block_words})"
    num_full_blocks_sql = f"source_size DIV {block_words}"
    with_offsets = with_cumulative_offset(
        materialize(block_counts), "stream", "xxhash64(shard)", "shard", "count"
    )
    order_by_sql = f"xxhash64(stream, draw, {layout.seed:d}), stream, draw"
    return (
        repartition_for_fanout(with_offsets, "shard")
        .selectExpr("*", "explode(sequence(before, before + count - 1)) AS draw")
        .selectExpr(
            "*",
            f"draw DIV {num_blocks_sql} AS epoch",
            f"draw % {num_blocks_sql} AS turn",
        )
        .selectExpr("*", f"xxhash64(stream, epoch, {layout.seed:d}) AS key")
        .selectExpr(
            "shard",
            f"row_number() OVER (PARTITION BY shard ORDER BY {order_by_sql}) - 1 AS slot",
            "stream",
            "epoch",
            # A source's trailing partial block is not permuted, so it comes last in each epoch.
            f"if(turn < {num_full_blocks_sql}, {_permute_index_sql('turn', num_full_blocks_sql, 'key')}, turn) AS block",
            f"least({block_words}, quota - epoch * source_size - turn * {block_words}) AS words",
        )
    )


def _build_blocks(sizes: DataFrame, layout: MixLayout) -> DataFrame:
    """Return the document segments that make up each source's blocks."""
    block_words = f"{layout.block_words:d}"
    sort_key_sql = f"xxhash64(document, {layout.seed:d})"
    block_range_sql = (
        f"sequence(before DIV {block_words}, (before + size - 1) DIV {block_words})"
    )
    return (
        with_cumulative_offset(
            sizes.filter("size > 0"), "stream", sort_key_sql, "document, row", "size"
        )
        .selectExpr("*", f"explode({block_range_sql}) AS block")
        .selectExpr("*", f"greatest(before, block * {block_words}) AS first")
        .selectExpr(
            "stream",
            "block",
            "row",
            "document",
            f"first - block * {block_words} AS offset",
            "first - before AS start",
            f"least(before + size, (block + 1) * {block_words}) - first AS length",
        )
    )


def _permute_index_sql(index: str, size: str, key: str) -> str:
    """Build SQL for a keyed swap-or-not permutation of `0 .. size - 1` (Hoang, Morris and Rogaway, 2012)."""
    partner_sql = f"pmod(shiftright(xxhash64({key}, step), 1) - at, {size})"
    swap_sql = (
        f"if(xxhash64({key}, step, greatest(at, {partner_sql})) < 0, {partner_sql}, at)"
    )
    return f"aggregate(sequence(1, {_SWAP_ROUNDS}), {index}, (at, step) -> {swap_sql})"
