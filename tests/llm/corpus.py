"""Small test corpora. All texts, names, numbers and credentials here are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import create_df

# Column and lambda variable names that the operators use internally.
CONFLICTING_COLUMNS = """address before bucket copies count document fingerprint id identity item kind length m
offset own piece pool root row rule s salt score shard size slot spans start stream tile token value
x""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One  two\tTHREE",
    "one two three",
    "Ünïcode É\u00a0wörds \u2003 名前 😀 stay\x1cwhole İ",
    "line\nline\n\n \n \nline\r\nline",
    "a b c d e " * 7,
    "x" * 30_000,
]


def generate_text(seed: int, num_words: int, vocabulary: int = 3000) -> str:
    rng = random.Random(seed)
    return " ".join(_make_word(rng.randrange(vocabulary)) for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = _make_word(rng.randrange(10**6))
    return " ".join(words)


def create_documents_df(spark, rows) -> DataFrame:
    """Create a DataFrame from `(doc_id, text[, source])` rows, adding `CONFLICTING_COLUMNS`."""
    df = create_df(spark, rows, "doc_id BIGINT, text STRING, source STRING")
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def collect_records(df: DataFrame) -> list[dict]:
    return pa.table(df.toArrow()).to_pylist()


def brute_force_components(ids, has_edge) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, using all-pairs comparison."""
    components = {}
    for root in sorted(ids):
        frontier = [] if root in components else [root]
        while frontier:
            components |= dict.fromkeys(frontier, root)
            unvisited = [node for node in ids if node not in components]
            frontier = [
                node for node in unvisited if any(has_edge(x, node) for x in frontier)
            ]
    return components


def _make_word(number: int) -> str:
    syllables = "ba de ki lo mu na pe ri so tu".split()
    return "".join(syllables[int(digit)] for digit in str(number))
