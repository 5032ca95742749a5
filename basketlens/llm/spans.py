"""SQL expressions that find, format and redact spans in the `text` column without a shuffle.

A span has a `kind`, a `start` and an exclusive `end`, with zero-based code point offsets. Patterns
use possessive quantifiers and lookbehinds to match very long texts in linear time without
overflowing the stack.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from basketlens.llm.expressions import let, quoted, prefix_scan

CONTEXT_CHARS = 40


@dataclass(frozen=True)
class Pattern:
    """A regular expression whose leftmost, non-overlapping matches are spans of one kind.

    `check` is a SQL predicate on `m.value`; a match that fails it is dropped without retrying a
    shorter match. `needs` is a cheap SQL prefilter on `text` that must hold for a match to exist.
    A `base` span is always reported; the others are candidates.
    """

    kind: str
    regex: str
    check: str = "true"
    needs: str = "true"
    base: bool = False


def find_spans_sql(patterns: Sequence[Pattern]) -> str:
    """Build SQL for an array of matching spans, ordered by pattern and then start offset.

    Each span also has `base`, `value`, `before` and `after` fields.
    """
    guarded_exprs = [
        f"if(text IS NOT NULL AND {prefilter}, concat({', '.join(map(_pattern_matches_sql, group))}), array())"
        for prefilter, group in groupby(patterns, lambda pattern: pattern.needs)
    ]
    return f"concat({', '.join(guarded_exprs)})"


def format_spans_sql(spans: str) -> str:
    """Build SQL that formats an array of spans as comma-separated `kind:start:end` entries."""
    return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"


def redact_spans_sql(spans: str) -> str:
    """Build SQL that replaces each span in `text` with `[KIND]`.

    Overlapping spans are merged and use the first span's placeholder.
    """

    def substring_sql(start: str, end: str) -> str:
        # UTF-32 can be sliced without scanning from the start. The decoder strips one byte order mark.
        byte_slice = f"substring(wide, 4 * {start} + 1, 4 * ({end} - {start}))"
        return f"decode(concat(X'0000FEFF', {byte_slice}), 'UTF-32')"

    prev_end = "coalesce(get(reach, i - 1), 0)"
    segment = f"if(s.start < {prev_end}, '', {substring_sql(prev_end, 's.start')} || '[' || upper(s.kind) || ']')"
    tail = substring_sql("element_at(reach, -1)", "length(text)")
    sort_key = "struct(s.start AS start, -s.end AS back, s.kind AS kind)"
    redacted = let(
        f"array_join(transform(ordered, (s, i) -> {segment}), '') || {tail}",
        wide="encode(text, 'UTF-32')",
        ordered=f"sort_array(transform(hidden, s -> {sort_key}))",
        reach=prefix_scan("transform(ordered, s -> -s.back)", "greatest({}, {})"),
    )
    return let(f"if(size(hidden) = 0, text, {redacted})", hidden=spans)


def _pattern_matches_sql(pattern: Pattern) -> str:
    """Build SQL for one pattern's spans, deriving offsets from the match and gap lengths."""
    regex = quoted(pattern.regex)
    span = f"""named_struct(
        'kind', '{pattern.kind}', 'start', ends[i] - length(hit), 'end', ends[i],
        'base', {pattern.base}, 'value', hit,
        'before', right(gaps[i], {CONTEXT_CHARS}), 'after', left(gaps[i + 1], {CONTEXT_CHARS}))"""
    valid_spans = let(
        f"filter(transform(hits, (hit, i) -> {span}), m -> {pattern.check})",
        gaps=f"split(text, {regex})",
        ends=prefix_scan(
            "transform(hits, (hit, i) -> length(gaps[i]) + length(hit))", "{} + {}"
        ),
    )
    matches = f"regexp_extract_all(text, {regex}, 0)"
    return let(f"if(size(hits) = 0, array(), {valid_spans})", hits=matches)
