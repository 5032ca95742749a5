"""Bin packing of document pieces into training sequences, without splitting any piece.

Pieces are randomly partitioned into pools, so each pool follows the corpus's length distribution.
Each pool is then packed by bin completion in its own task. Packing pools independently wastes
little capacity: the loss grows only with the square root of the pool size.
"""

import math
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketlens.llm.bin_completion import pack_by_bin_completion
from basketlens.sources.scratch import materialize_with_metrics

PIECES_PER_POOL = 20_000
STEPS_PER_PIECE = 20


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    pool_pieces: int = PIECES_PER_POOL,
    steps_per_piece: int = STEPS_PER_PIECE,
) -> DataFrame:
    """Assign each row from `tokenize_into_pieces` a `sequence_id` and an `offset` in that sequence.

    Pieces are contiguous from offset 0, and duplicate rows are placed separately. `steps_per_piece`
    only limits the search for a better packing: a pool never uses more sequences than best-fit
    decreasing would.
    """
    indexed_pieces, metrics = materialize_with_metrics(
        pieces.selectExpr("struct(*) AS item", "monotonically_increasing_id() AS row"),
        pieces="count(*)",
        fitting=f"count_if(item.length BETWEEN 1 AND {capacity:d})",
    )
    if metrics["fitting"] < metrics["pieces"]:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    num_pools = max(math.ceil(metrics["pieces"] / pool_pieces), 1)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("length", "ascending"), ("row", "ascending")])
        bins = pack_by_bin_completion(
            pool["length"].to_pylist(), capacity, steps_per_piece * len(pool)
        )
        lengths = np.fromiter(chain.from_iterable(bins), np.int64)
        bin_indices = np.repeat(np.arange(len(bins)), list(map(len, bins)))
        pool_offsets = np.cumsum(lengths) - lengths
        offsets = pool_offsets - pool_offsets[np.searchsorted(bin_indices, bin_indices)]
        length_order = np.argsort(lengths, kind="stable")
        base_sequence_id = pool["pool"][0].as_py() << 32
        columns = [
            pool["item"],
            base_sequence_id + bin_indices[length_order],
            offsets[length_order],
        ]
        return pa.table(columns, ["item", "sequence_id", "offset"])

    pooled = indexed_pieces.selectExpr(
        "*", "item.length", f"CAST(pmod(xxhash64(row), {num_pools}) AS INT) AS pool"
    )
    schema = indexed_pieces.selectExpr(
        "item", "row AS sequence_id", "row AS offset"
    ).schema
    packed = (
        pooled.repartitionById(num_pools, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, schema)
    )
    passthrough_columns = [
        name for name in pieces.columns if name not in ("sequence_id", "offset")
    ]
    return packed.select(
        *(packed["item"][name].alias(name) for name in passthrough_columns),
        *schema.names[1:],
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its token `ids` and its pieces' `doc_ids` and `offsets`."""
    return (
        packed.groupBy("sequence_id")
        .agg(expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (so_far, more) -> concat(so_far, more)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
