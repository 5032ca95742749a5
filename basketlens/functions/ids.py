"""SQL expressions for row numbers and for lookups in a short list of ids."""

from collections.abc import Sequence

# Per the Spark docs, the upper bits hold the partition id and the lower 33 bits the row number.
ROW_IN_PARTITION = f"(monotonically_increasing_id() & {2**33 - 1})"


def is_one_of(column: str, ids: Sequence[int]) -> str:
    """Return a SQL predicate testing whether `column` is in `ids`, which may be empty."""
    return f"({column} IN ({_format_bigint_literals(ids)}))" if ids else "false"


def position_in(column: str, ids: Sequence[int]) -> str:
    """Return SQL for the zero-based index of `column` in `ids`, or -1 if not found."""
    return (
        f"CAST(array_position(array({_format_bigint_literals(ids)}), {column}) - 1 AS INT)"
        if ids
        else "-1"
    )


def _format_bigint_literals(ids: Sequence[int]) -> str:
    return ", ".join(f"{value:d}L" for value in ids)
