"""Scan for secrets and classify each candidate by how widely it occurs in the corpus.

A tutorial key appears under many owners, while a leaked key is limited to its owner and a few
forks. Candidates are therefore hashed, and distinct repositories and owners are counted per hash.
Only hashes are stored or shuffled, never plaintext secrets, and the scan uses only built-in SQL.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from basketlens.llm.expressions import regex_alternation, let, quoted
from basketlens.llm.spans import Pattern, find_spans_sql
from basketlens.operators.parallel import salted_lookup_join
from basketlens.sources.scratch import materialize

# A secret with multiple owners still counts as private if it is within both of these limits.
MAX_OWNERS = 2
MAX_REPOSITORIES = 5

MIN_ENTROPY_BITS = 3.0

_ASSIGNMENT_REGEX = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""
)
_HAS_DIGIT = "text RLIKE '[0-9]'"

# Published vendor prefixes for access tokens, and patterns that identify placeholder values.
_VENDOR_PREFIXES = (
    "gh[oprsu]_ github_pat_ glpat- xox[abprs]- [rs]k_live_ AIza npm_ pypi-".split()
)
_PLACEHOLDER_PATTERNS = (
    "example sample dummy changeme placeholder your[_-] xxxx 123456 abcdef".split()
)

PATTERNS = (
    Pattern(
        "assign",
        _ASSIGNMENT_REGEX + r"[A-Za-z0-9+/_.=-]++",
        check=f"length(regexp_replace(m.value, {quoted('^' + _ASSIGNMENT_REGEX)}, '')) >= 12",
        needs="(contains(text, '=') OR contains(text, ':'))",
        base=True,
    ),
    Pattern("access", "AKIA[A-Z0-9]{14,}+", needs="contains(text, 'AKIA')", base=True),
    Pattern("hex", "[0-9a-f]{16,}+", base=True),
    Pattern(
        "vendor",
        rf"\b{regex_alternation(_VENDOR_PREFIXES)}[\w-]{{20,}}+",
        needs="text RLIKE '[_0-9-]'",
    ),
    Pattern(
        "jwt",
        r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+",
        needs="contains(text, 'eyJ')",
    ),
    Pattern(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]{11,31}-----",
        needs="contains(text, '-----BEGIN')",
    ),
    Pattern(
        "url_password",
        r"(?<=://)[^\s/:@]++:[^\s/@]{6,}+(?=@)",
        needs="contains(text, '://')",
    ),
    Pattern(
        "random",
        r"[A-Za-z0-9+/_-]{32,}+={0,2}",
        check="m.value RLIKE '[a-z]' AND m.value RLIKE '[A-Z]' AND m.value RLIKE '[0-9]'",
        needs=_HAS_DIGIT,
    ),
)


def scan(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    max_owners: int = MAX_OWNERS,
    max_repositories: int = MAX_REPOSITORIES,
) -> DataFrame:
    """Return each row's `doc_id` and secret `spans`, sorted by start and then `PATTERNS` order.

    `owner` and `repository` are column names; null counts as a distinct value in both. Each span
    includes its secret's `owners` and `repositories` counts and a `verdict`: `example` if widely
    copied, otherwise `live` if it looks random, otherwise `placeholder`. Spans from base patterns
    are always kept; other spans are kept only if `live`.
    """
    scanned = materialize(
        docs.select(
            expr("struct(doc_id, xxhash64(text) AS version) AS document"),
            col(owner).alias("owner"),
            col(repository).alias("repository"),
            expr(f"{_candidate_secrets_sql()} AS candidates"),
        )
    )
    candidates = scanned.selectExpr(
        "document", "owner", "repository", "inline(candidates)"
    )
    is_private_sql = f"owners = 1 OR owners <= {max_owners:d} AND repositories <= {max_repositories:d}"
    span_sql = "struct(start, place, kind, end, base, verdict, owners, repositories)"
    classified_spans = (
        salted_lookup_join(
            candidates.drop("owner", "repository"),
            count_secret_owners_and_repositories(candidates),
            "secret",
            "document",
        )
        .selectExpr(
            "*",
            f"if({is_private_sql}, if(lively, 'live', 'placeholder'), 'example') AS verdict",
        )
        .filter("base OR verdict = 'live'")
        .groupBy("document")
        .agg(expr(f"sort_array(collect_set({span_sql})) AS spans"))
    )
    return (
        scanned.select("document")
        .join(classified_spans, "document", "left")
        .selectExpr("document.doc_id", "coalesce(spans, array()) AS spans")
    )


def count_secret_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Count distinct `owners` and `repositories` per `secret`, in stages to avoid data skew."""
    return (
        candidates.select("secret", "owner", "repository")
        .distinct()
        .groupBy("secret", "owner")
        .count()
        .groupBy("secret")
        .agg(expr("count(*) AS owners"), expr("sum(count) AS repositories"))
    )


def _candidate_secrets_sql() -> str:
    """Return SQL for the pattern matches, with each value replaced by its hash.

    Assignment prefixes are stripped first, so the hash does not depend on the variable name.
    """
    candidate_sql = let(
        f"""named_struct('kind', m.kind, 'start', m.start, 'end', m.end, 'base', m.base,
            'place', place, 'secret', unhex(sha2(bare, 256)), 'lively', {_is_likely_secret_sql('bare')})""",
        bare=f"regexp_replace(m.value, {quoted('^' + _ASSIGNMENT_REGEX)}, '')",
    )
    return f"transform({find_spans_sql(PATTERNS)}, (m, place) -> {candidate_sql})"


def _is_likely_secret_sql(value: str) -> str:
    """Return a SQL predicate that checks whether `value` looks like a real secret.

    It must contain both letters and digits, match no placeholder pattern, and have at least
    `MIN_ENTROPY_BITS` of Shannon entropy per character.
    """
    char_frequency_sql = f"1 - length(replace({value}, letter)) / length({value})"
    frequencies_sql = (
        f"transform(array_distinct(split({value}, '')), letter -> {char_frequency_sql})"
    )
    return f"""{value} RLIKE '[0-9]' AND {value} RLIKE '[A-Za-z]'
        AND NOT {value} RLIKE {quoted('(?i)' + regex_alternation(_PLACEHOLDER_PATTERNS))}
        AND aggregate({frequencies_sql}, 0D, (bits, p) -> bits - p * log2(p)) >= {MIN_ENTROPY_BITS}"""
