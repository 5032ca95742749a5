"""Helpers for building small test inputs and comparing results."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from basketlens.plans.definitions import get_query_sql, with_shared_ctes
from basketlens.sources.schemas import TABLES
from basketlens.sources.scratch import materialize

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def create_arrow_table(rows, schema: str) -> pa.Table:
    columns = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def create_purchase_edges(spark, baskets: dict[int, dict[int, int]]) -> DataFrame:
    """Create a DataFrame of purchase edges from `{user_id: {product_id: count}}`."""
    rows = [
        (user_id, *entry)
        for user_id, basket in baskets.items()
        for entry in basket.items()
    ]
    return materialize(
        create_df(spark, rows, "user_id BIGINT, product_id BIGINT, total_order BIGINT")
    )


def write_shop(data_dir: Path, **tables) -> str:
    """Write all shop tables as Parquet. Omitted tables are written empty."""
    for table in TABLES:
        append_table_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def append_table_file(data_dir: Path, table: str, rows) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(create_arrow_table(rows, TABLES[table]), table_dir / file_name)


def write_files(output_dir: Path, files: dict[str, list[str]]) -> str:
    for name, lines in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(output_dir)


def run_sql(data_dir: str, statement: str) -> list[tuple]:
    """Run a self-contained DuckDB statement against the shop tables and return its rows."""
    with duckdb.connect() as conn:
        for table in TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            source = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {table} AS FROM read_parquet('{source}')")
        return conn.sql(statement).fetchall()


def run_sql_with_shared_terms(data_dir: str, statement: str) -> list[tuple]:
    """Run a statement that may reference the shared CTEs and return its rows."""
    return run_sql(data_dir, with_shared_ctes(statement))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return _sort_rows(map(tuple, df.collect()))


def assert_rows_equal(result_df: DataFrame, expected) -> None:
    """Assert that the rows match, ignoring row order and floating-point rounding."""
    expected_approx = [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in _sort_rows(expected)
    ]
    assert collect_sorted_rows(result_df) == expected_approx


def assert_matches_sql(result_df: DataFrame, query, data_dir: str) -> None:
    assert_rows_equal(result_df, run_sql(data_dir, get_query_sql(query)))


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ]

    return sorted(rows, key=sort_key)
