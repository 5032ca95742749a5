"""Production settings and corpus table helpers shared by the reports and the pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from basketlens.llm import mixing, packing, toxicity
from basketlens.llm.tokens import tokenize_into_pieces
from basketlens.sources.files import escape_glob_path

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (5, 2, 1)
NUM_SHARDS = 8

# Hold out the toxicity labels of one third of the documents for evaluation.
IS_HOLDOUT = "crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 3 = 1"

# Keywords and paths that identify gambling, adult, spam and tracking sites, and non-prose pages.
BLOCKED_URL_PATTERNS = (
    """^ads^ ^adult^ ^bets^ ^betting^ ^casino^ ^cheap^pills^ ^porn^ ^spam^ ^xxx^
/wp-admin/ /wp-login. /cgi-bin/ ^sessionid= /download/*.exe^""".split()
)

URL_RULES = (
    ("site", "net/", "block"),
    ("site", "example.net/en/", "allow"),
    ("site", "example.com/de/", "block"),
    ("site", "org/fr/", "allow"),
    *(("pattern", pattern, "block") for pattern in BLOCKED_URL_PATTERNS),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels` or `pages` table from a Parquet file or directory."""
    return spark.read.parquet(escape_glob_path(f"{data_dir}/{name}.parquet"))


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train the toxicity classifier, excluding the holdout labels."""
    return toxicity.fit(docs, labels.filter(f"NOT {IS_HOLDOUT}"))


def weighted_mix(docs: DataFrame) -> DataFrame:
    """Return each document's sampled word count for a weighted mix the size of the corpus."""
    sizes = mixing.compute_document_sizes(docs)
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_round_robin_weights(sizes, SOURCE_WEIGHTS)
    )
    return mixing.count_sampled_words(
        sizes, targets, mixing.mix_sources(sizes, targets)
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces of token ids. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_into_pieces(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_LENGTH
    )


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return packed sequences with their token `ids` and their pieces' `doc_ids` and `offsets`."""
    return packing.assemble_sequences(
        packing.pack_pieces(tokenize_documents(docs, tokenizer_dir), SEQUENCE_LENGTH)
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's sequence and offset, with its token ids replaced by a CRC32 checksum."""
    checksummed_pieces = (
        tokenize_documents(docs, tokenizer_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    return packing.pack_pieces(checksummed_pieces, SEQUENCE_LENGTH)
