"""The shop's source tables, each stored at `<folder>/<table>.parquet` as a file or a folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from basketlens.sources.files import escape_glob_path
from basketlens.sources.schemas import TABLES


@dataclass(frozen=True)
class Shop:
    """Reads the source tables in a folder using their declared schemas.

    `files_per_batch` limits the micro-batch size, so a large backlog is committed incrementally.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int = 1000

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLES[table]).parquet(
            escape_glob_path(self.path(table))
        )

    def stream(self, table: str) -> DataFrame:
        """Read the table's existing and newly arriving files as a stream."""
        reader = self.spark.readStream.schema(TABLES[table])
        # The file source requires a folder or a glob. A glob also supports single-file tables.
        pattern = f"{escape_glob_path(self.folder)}/{{{table}.parquet}}"
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            pattern
        )

    @property
    def aisles(self) -> DataFrame:
        return self.read("aisles")

    @property
    def products(self) -> DataFrame:
        return self.read("products")

    @property
    def orders(self) -> DataFrame:
        return self.read("shop_orders")

    @property
    def order_lines(self) -> DataFrame:
        return self.read("order_products")

    @property
    def events(self) -> DataFrame:
        return self.read("shop_events")

    @property
    def requests(self) -> DataFrame:
        return self.read("rec_requests")
