import random
import re

from pyspark.sql.functions import lit

from basketlens.llm.recipe import URL_RULES
from basketlens.llm.url_rules import (
    apply_url_rules,
    build_rule_index,
    create_rule_table,
)
from tests.llm.corpus import CONFLICTING_COLUMNS
from tests.support import assert_rows_equal, create_df

PAGE_SCHEMA = "page_id BIGINT, url STRING"
RULE_SCHEMA = "kind STRING, rule STRING, verdict STRING"
RULES = [
    *URL_RULES,
    ("site", "a.org", "block"),
    ("site", "b.com/e", "allow"),
    ("site", "b.com/e", "block"),
    ("pattern", "ampl", "allow"),
    ("pattern", "/fr/*?q=(1)", "block"),
]


def reference_verdict(url: str | None) -> tuple:
    url_match = re.search(r"(?s)://([^/?#]*)([^?#]*)(.*)", url or "")
    host, path, suffix = url_match.groups() if url_match else ("", "", "")
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)

    def matches_rule(kind: str, rule: str) -> bool:
        if kind == "site":
            domain, slash, path_prefix = rule.partition("/")
            return f".{host}".endswith(f".{domain}") and path.startswith(
                slash + path_prefix
            )
        wildcards = {"*": ".*", "^": r"(\A|\Z|[^a-z0-9])"}
        regex = "".join(wildcards.get(char, re.escape(char)) for char in rule)
        return bool(re.search(f"(?ais){regex}", host + path + suffix))

    matching_rules = [rule for rule in RULES if matches_rule(*rule[:2])]
    best_rule = max(
        matching_rules,
        key=lambda rule: (rule[0] == "site", len(rule[1]), rule[2] == "block", rule[1]),
        default=(None, None, "allow"),
    )
    return host, path, *best_rule


def test_indexed_verdicts_match_brute_force(spark):
    hosts = "net Example.NET www.example.net myexample.net example.com example.net:80 a.org xa.org"
    hosts += " b.com Casino-x.org casinos.org É.org net.example.org"
    paths = ["", "/", "/en/", "/EN/1", "/en", "/de/ads", "/fr/a?q=(1)"]
    paths += ["?u=x://net/", "#/fr/", "/\n"]
    urls = [f"https://{host}{path}" for host in hosts.split() for path in paths]
    urls += [None, "", "example.net/", "://", "://net/"]
    urls += ["x://a.io/download/" + "a/" * 9000 + "b.EXE"]
    rows = [*enumerate(urls), (0, urls[0]), (None, urls[1])]
    pages_df = create_df(spark, rows, PAGE_SCHEMA).withColumns(
        {name: lit(1) for name in CONFLICTING_COLUMNS}
    )
    invalid_rules_df = create_df(
        spark, [(None,) * 3, ("site", "", "block")], RULE_SCHEMA
    )
    result_df = apply_url_rules(
        pages_df, create_rule_table(spark, RULES * 2).union(invalid_rules_df)
    )
    assert_rows_equal(
        result_df, [(page_id, *reference_verdict(url)) for page_id, url in rows]
    )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    tokens = random.Random(1).sample(["net"] * 9 + ["example"] * 5 + ["en"] * 2, 16)
    tokens_df = create_df(spark, [(token,) for token in tokens], "token STRING")
    expected = {"example.net/en/": "en", "example.net/en": "example", "net": "net"}
    rules = [
        *(("site", rule, "block") for rule in expected),
        ("pattern", "ads*/net", "block"),
    ]
    index_df = build_rule_index(create_rule_table(spark, rules), tokens_df)
    assert_rows_equal(
        index_df.select("rule", "token"), [*expected.items(), ("ads*/net", "")]
    )


def test_handles_empty_pages_or_rules(spark):
    assert (
        apply_url_rules(
            create_df(spark, [], PAGE_SCHEMA), create_rule_table(spark, RULES)
        ).count()
        == 0
    )
    result_df = apply_url_rules(
        create_df(spark, [(1, "x://a/b")], PAGE_SCHEMA),
        create_rule_table(spark, []),
        default="block",
    )
    assert_rows_equal(result_df, [(1, "a", "/b", None, None, "block")])
