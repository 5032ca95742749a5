"""SQL expression builders shared by several operators."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

_SCAN_CHUNK_SIZE = 256


def quoted(text: str) -> str:
    """Return `text` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def regex_alternation(patterns: Iterable[str]) -> str:
    """Return a non-capturing regex group that matches any of `patterns`."""
    return f"(?:{'|'.join(patterns)})"


def ascii_lower(text: str) -> str:
    """Return SQL that lowercases only the ASCII letters A to Z."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def let(body: str, **bindings: str) -> str:
    """Return SQL that evaluates each binding once, in order, for use in `body` and later bindings.

    If inlined, an expression used inside a lambda would be recomputed for every array element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_scan(array_sql: str, combine: str) -> str:
    """Return SQL for the running totals of a non-empty INT array.

    `combine` is a template such as `{} + {}`. Each append copies the array, so totals are computed
    within small chunks and then carried across chunks.
    """

    def sequential_scan_sql(items_sql: str) -> str:
        total_sql = combine.format("coalesce(try_element_at(totals, -1), 0)", "item")
        empty_array_sql = "CAST(array() AS ARRAY<INT>)"
        return f"aggregate({items_sql}, {empty_array_sql}, (totals, item) -> array_append(totals, {total_sql}))"

    chunk_scan_sql = sequential_scan_sql(f"slice(numbers, head, {_SCAN_CHUNK_SIZE})")
    total_with_carry_sql = combine.format("coalesce(get(carries, n - 1), 0)", "total")
    return let(
        f"flatten(transform(runs, (run, n) -> transform(run, total -> {total_with_carry_sql})))",
        numbers=array_sql,
        runs=f"transform(sequence(1, size(numbers), {_SCAN_CHUNK_SIZE}), head -> {chunk_scan_sql})",
        carries=sequential_scan_sql("transform(runs, run -> element_at(run, -1))"),
    )
