"""Read and write the headerless CSV relations passed from the count jobs to the graph load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketlens.sources.files import escape_glob_path

# These options let any string round-trip, including whitespace, commas, quotes and line breaks.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_relation(df: DataFrame, folder: str) -> None:
    """Write one CSV file per partition into a folder that does not exist yet."""
    df.write.csv(str(folder), **_CSV_OPTIONS)


def read_relation(
    spark: SparkSession, folder: str, schema: str | StructType
) -> DataFrame:
    """Read all data files in a folder, skipping success markers and checksum files.

    A field that cannot be parsed as its declared type becomes null; the rest of the row is kept.
    Files are split across tasks unless the folder contains a multiline value.
    """
    # With the default `nullValue`, a quoted empty string would also be read as null.
    reader = spark.read.schema(schema).options(nullValue="\0", **_CSV_OPTIONS)
    df = reader.csv(escape_glob_path(folder))
    if "string" in dict(df.dtypes).values() and _has_unbalanced_quotes(spark, folder):
        return reader.csv(escape_glob_path(folder), multiLine=True)
    return df


def _has_unbalanced_quotes(spark: SparkSession, folder: str) -> bool:
    quote_count_expr = """octet_length(value) - octet_length(replace(value, '"'))"""
    return (
        spark.read.text(escape_glob_path(folder))
        .filter(f"({quote_count_expr}) % 2 = 1")
        .count()
        > 0
    )
