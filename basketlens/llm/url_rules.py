"""Allow or block URLs against a rule list of any size, using built-in SQL functions.

An inverted index keys each rule by the rarest token that every matching URL must contain. A URL's
tokens are joined to the index to find a few candidate rules, and only their regexes are evaluated.

A rule table has `kind`, `rule` and `verdict` (`allow` or `block`) columns. There are two kinds:

* A `site` such as `example.com/de/` matches that host and its subdomains, with that path prefix.
* A `pattern` such as `^ads^*.gif` matches anywhere after the scheme, ignoring ASCII case. `*` matches
  any text, and `^` matches the start, the end or one character other than an ASCII letter or digit.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from basketlens.llm.expressions import ascii_lower, quoted
from basketlens.operators.parallel import (
    salted_join,
    salted_lookup_join,
    allow_skew_join_split,
)
from basketlens.sources.scratch import materialize

# Index key for rules that contain no complete token. It is added to every URL's tokens.
_WILDCARD_TOKEN = "''"

_SLICE_ROWS = 4096


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short `(kind, rule, verdict)` list. Read long lists from files."""
    rows = ", ".join(f"struct({', '.join(map(quoted, rule))})" for rule in rules)
    schema = "ARRAY<STRUCT<kind: STRING, rule: STRING, verdict: STRING>>"
    return spark.range(0, 1, numPartitions=1).selectExpr(
        f"inline(CAST(array({rows}) AS {schema}))"
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return `page_id`, `host`, `path`, and the `kind`, `rule` and `verdict` applied to each `url`.

    Sites take precedence over patterns, then longer rules, then `block`. If no rule matches, the
    verdict is `default`. A null URL, or one without `://`, has an empty host and path. Rules that
    are empty or have an unknown kind or verdict are ignored.
    """
    host = ascii_lower("coalesce(regexp_extract(url, '://([^/?#]*)'), '')")
    after_host = "coalesce(regexp_extract(url, '(?s)://[^/?#]*(.*)'), '')"
    parsed = materialize(
        pages.selectExpr(
            "page_id", f"{host} AS host", f"{after_host} AS rest"
        ).selectExpr(
            "page_id",
            "host",
            "regexp_extract(rest, '^[^?#]*', 0) AS path",
            "host || rest AS address",
        )
    )
    tokens_sql = f"regexp_extract_all({ascii_lower('address')}, '[a-z0-9]+', 0)"
    addresses = materialize(parsed.select("address").distinct())
    tokens = addresses.selectExpr(
        "*", f"explode(array_union({tokens_sql}, array({_WILDCARD_TOKEN}))) AS token"
    )
    index = materialize(build_rule_index(rules, tokens))
    matched_tokens = tokens.join(
        allow_skew_join_split(index.select("token").distinct()), "token"
    )
    precedence = "struct(kind = 'site', length(rule), verdict = 'block', rule)"
    best_matches = (
        salted_join(
            materialize(matched_tokens), index, ["token"], "address", _SLICE_ROWS
        )
        .filter("address RLIKE regex")
        .groupBy("address")
        .agg(expr(f"max_by(struct(kind, rule, verdict), {precedence}) AS best"))
    )
    return salted_lookup_join(
        parsed, best_matches, "address", split_by="page_id"
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "best.kind",
        "best.rule",
        f"coalesce(best.verdict, {quoted(default)}) AS verdict",
    )


def build_rule_index(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return each distinct rule with its `regex` and its least frequent `token` in `tokens`."""
    delimited_rule = ascii_lower(
        "if(kind = 'site', '.' || rule || if(contains(rule, '/'), '', '/'), rule)"
    )
    complete_tokens = (
        f"regexp_extract_all({delimited_rule}, '(?<=[^a-z0-9*])[a-z0-9]++(?=[^*])', 0)"
    )
    is_valid = (
        "kind IN ('site', 'pattern') AND verdict IN ('allow', 'block') AND rule <> ''"
    )
    return (
        rules.filter(is_valid)
        .selectExpr(
            "kind", "rule", "verdict", f"explode_outer({complete_tokens}) AS token"
        )
        .join(allow_skew_join_split(tokens.groupBy("token").count()), "token", "left")
        .groupBy("kind", "rule", "verdict")
        .agg(
            expr(
                f"coalesce(min_by(token, struct(coalesce(count, 0), token)), {_WILDCARD_TOKEN}) AS token"
            )
        )
        .selectExpr(
            "*",
            f"if(kind = 'site', {_site_regex_sql()}, {_pattern_regex_sql()}) AS regex",
        )
    )


def _escape_regex_sql(text: str, char_class: str) -> str:
    replacement = quoted(r"\\$0")
    return f"regexp_replace({text}, {quoted(char_class)}, {replacement})"


def _site_regex_sql() -> str:
    host = _escape_regex_sql(ascii_lower("substring_index(rule, '/', 1)"), r"\p{Punct}")
    path = _escape_regex_sql("regexp_extract(rule, '(?s)/.*', 0)", r"\p{Punct}")
    return f"'^(?:[^/?#]*[.])?' || {host} || '(?![^/?#])' || {path}"


def _pattern_regex_sql() -> str:
    escaped_rule = _escape_regex_sql("rule", r"[\p{Punct}&&[^*^]]")
    separator = quoted(r"(?:\A|\z|[^A-Za-z0-9])")
    return f"'(?is)' || replace(replace({escaped_rule}, '*', '.*?'), '^', {separator})"
