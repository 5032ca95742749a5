"""A file-based table store with atomic multi-table commits.

Spark's overwrite mode deletes old files before writing new ones, so a failure in between loses the
table. This store always writes to a new folder, then records each table's folders in one small
commit file. Nothing is deleted: readers keep a consistent snapshot while a job writes the next
version, and `Store.unused_folders` lists what a retention job can remove.

Keyed tables are hash-partitioned. A change reads, writes and compacts only the partitions that
contain its keys.

    <root>/_commits/0000000002.json
    <root>/<table>/<commit>-<random>/[slice=<partition>/]part-*.parquet
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import zip_longest
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketlens.session import run_concurrently
from basketlens.sources.files import Folder, escape_glob_path
from basketlens.sources.relations import read_relation, write_relation

# Each upsert adds an anti-join on read, and each append adds a folder to list. A partition is
# compacted once it exceeds either threshold.
MAX_UPSERTS = 8
MAX_APPENDS = 256

_COMMITS_DIR = "_commits"
_PARTITION_COLUMN = "slice"


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with `rows`, as Parquet or as a headerless CSV relation."""

    rows: DataFrame
    csv: bool = False


@dataclass(frozen=True)
class Append:
    """Append `rows` to the table. `by` sets the partition key used to prune reads with `near`."""

    rows: DataFrame
    by: Sequence[str] = ()

    def applied_to(self, existing: DataFrame) -> DataFrame:
        return existing.unionByName(self.rows)


@dataclass(frozen=True)
class Upsert:
    """Upsert `rows`, replacing all existing rows with the same `key`, and drop the keys in `delete`.

    Only changed rows are written. Key columns must not be null, and a table's key cannot change.
    `by` selects the key columns to partition by, and defaults to all of them.
    """

    rows: DataFrame
    key: Sequence[str]
    delete: DataFrame | None = None
    by: Sequence[str] = ()

    def keys(self) -> DataFrame:
        """Return the keys whose existing rows are replaced or deleted."""
        keys = self.rows.select(*self.key)
        return (
            keys if self.delete is None else keys.union(self.delete.select(*self.key))
        )

    def applied_to(self, existing: DataFrame) -> DataFrame:
        return existing.join(self.keys(), list(self.key), "anti").unionByName(self.rows)


Change = Replace | Append | Upsert
Changes = dict[str, Change]


class Store:
    """Manages the tables under a root folder. Supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.path
        self._state = {"version": 0, "tables": {}, "notes": {}}
        if latest_commit := self._folder.last_name(f"{_COMMITS_DIR}/*.json"):
            self._state = json.loads(
                self._folder.read_text(f"{_COMMITS_DIR}/{latest_commit}")
            )

    def __contains__(self, table: str) -> bool:
        return table in self._state["tables"]

    def read(self, table: str, near: DataFrame | None = None) -> DataFrame:
        """Read a snapshot of the table as of the last commit. Later commits do not affect it.

        If `near` is given, prune the read to the partitions that its rows hash to.
        """
        metadata = self._entry(table)
        if metadata["csv"]:
            schema = StructType.fromJson(metadata["schema"])
            return read_relation(self.spark, self.folder(table), schema)
        partitions = set(metadata["parts"])
        if near is not None and metadata["by"] and partitions:
            partitions &= {
                str(partition)
                for (partition,) in near.selectExpr(_build_partition_expr(metadata))
                .distinct()
                .collect()
            }
        return self._read_parts(metadata, partitions)

    def read_or_empty(
        self, table: str, like: DataFrame, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the table if it exists, or return an empty DataFrame with the schema of `like`."""
        return self.read(table, near) if table in self else like.limit(0)

    def folder(self, table: str) -> str:
        """Return the single data folder of a table written by `Replace`, for external tools."""
        folders = _list_folders(self._entry(table), "rows")
        if len(folders) != 1:
            raise ValueError(f"table {table!r} is spread over {len(folders)} folders")
        return f"{self.root}/{folders[0]}"

    def note(self, name: str, default: Any = None) -> Any:
        """Return a metadata value committed with the tables, such as a job's progress."""
        return self._state["notes"].get(name, default)

    def commit(self, changes: Changes, notes: Mapping[str, Any] | None = None) -> None:
        """Write all changes, then commit them atomically together with `notes`."""
        writes = [
            partial(self._write, table, change) for table, change in changes.items()
        ]
        table_metadata = run_concurrently(self.spark, writes)
        state = {
            "version": self._state["version"] + 1,
            "tables": {**self._state["tables"], **dict(zip(changes, table_metadata))},
            "notes": {**self._state["notes"], **(notes or {})},
        }
        self._folder.create_text(
            f"{_COMMITS_DIR}/{state['version']:010}.json", json.dumps(state)
        )
        self._state = state

    def publish(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite one table and return its committed snapshot."""
        self.commit({table: Replace(rows)})
        return self.read(table)

    def unused_folders(self) -> list[str]:
        """List folders orphaned by old versions or failed writes. Call only with no active writer."""
        unused = []
        for table, metadata in self._state["tables"].items():
            referenced = {
                *_list_folders(metadata, "rows"),
                *_list_folders(metadata, "replaces"),
            }
            referenced_parents = {name.rpartition("/")[0] for name in referenced}
            for write_folder in (
                f"{table}/{name}" for name in self._folder.names(table)
            ):
                candidates = (
                    self._part_folders(write_folder).values()
                    if write_folder in referenced_parents
                    else [write_folder]
                )
                unused += [
                    f"{self.root}/{name}"
                    for name in candidates
                    if name not in referenced
                ]
        return unused

    def new_folder_name(self, table: str) -> str:
        """Return a unique path, relative to the root, for files in the next commit."""
        return f"{table}/{self._state['version'] + 1}-{uuid.uuid4().hex[:12]}"

    def _entry(self, table: str) -> dict:
        if table not in self:
            raise LookupError(f"{self.root} has no table {table!r}")
        return self._state["tables"][table]

    def _write(self, table: str, change: Change) -> dict:
        """Write the files for a change and return the table's updated commit metadata."""
        if isinstance(change, Replace):
            return self._write_whole(table, change.rows, csv=change.csv)
        partition_key = change.by or getattr(change, "key", ())
        if table not in self:
            return self._write_whole(table, change.rows, partition_key)
        metadata = self._entry(table)
        if metadata["csv"]:
            raise ValueError(f"the CSV table {table!r} can only be replaced")
        columns = StructType.fromJson(metadata["schema"]).names
        if partition_key and not metadata["by"]:
            return self._write_whole(
                table,
                change.applied_to(self.read(table)).select(columns),
                partition_key,
            )
        data_folders = self._write_parts(table, metadata, change.rows.select(columns))
        partitions = dict(metadata["parts"])
        if isinstance(change, Upsert):
            metadata = {**metadata, "key": metadata["key"] or list(change.key)}
            if metadata["key"] != list(change.key):
                raise ValueError(f"the table {table!r} has the key {metadata['key']}")
            tombstone_folders = data_folders
            if change.delete is not None:
                tombstone_folders = self._write_parts(table, metadata, change.keys())
            for partition in tombstone_folders.keys() & partitions.keys():
                partitions[partition] = [
                    *partitions[partition],
                    {"rows": [], "replaces": [tombstone_folders[partition]]},
                ]
        for partition, folder in data_folders.items():
            *earlier_layers, last_layer = partitions.get(partition, _build_layers())
            partitions[partition] = [
                *earlier_layers,
                {**last_layer, "rows": [*last_layer["rows"], folder]},
            ]
        return self._compacted(table, {**metadata, "parts": partitions})

    def _compacted(self, table: str, metadata: dict) -> dict:
        to_compact = {
            partition
            for partition, layers in metadata["parts"].items()
            if len(layers) > MAX_UPSERTS + 1 or len(layers[-1]["rows"]) > MAX_APPENDS
        }
        if not to_compact:
            return metadata
        compacted = self._write_parts(
            table, metadata, self._read_parts(metadata, to_compact)
        )
        unchanged = {
            partition: layers
            for partition, layers in metadata["parts"].items()
            if partition not in to_compact
        }
        return {
            **metadata,
            "parts": unchanged
            | {partition: _build_layers(name) for partition, name in compacted.items()},
        }

    def _write_whole(
        self, table: str, rows: DataFrame, by: Sequence[str] = (), csv: bool = False
    ) -> dict:
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        metadata = {
            "schema": rows.schema.jsonValue(),
            "csv": csv,
            "by": list(by),
            "count": num_partitions,
        }
        folders = self._write_parts(table, metadata, rows)
        return metadata | {
            "key": [],
            "parts": {
                partition: _build_layers(name) for partition, name in folders.items()
            },
        }

    def _write_parts(
        self, table: str, metadata: dict, rows: DataFrame
    ) -> dict[str, str]:
        """Write `rows` to a new folder and return the path of each partition written."""
        name = self.new_folder_name(table)
        if metadata["by"]:
            partitioned = rows.selectExpr(
                "*", f"{_build_partition_expr(metadata)} AS {_PARTITION_COLUMN}"
            ).hint("rebalance", _PARTITION_COLUMN)
            partitioned.write.partitionBy(_PARTITION_COLUMN).parquet(
                f"{self.root}/{name}"
            )
            return self._part_folders(name)
        if metadata["csv"]:
            write_relation(rows, f"{self.root}/{name}")
        else:
            rows.write.parquet(f"{self.root}/{name}")
        return {"0": name}

    def _part_folders(self, write_folder: str) -> dict[str, str]:
        names = (
            name
            for name in self._folder.names(write_folder)
            if name.startswith(f"{_PARTITION_COLUMN}=")
        )
        return {name.partition("=")[2]: f"{write_folder}/{name}" for name in names}

    def _read_parts(self, metadata: dict, parts: set[str]) -> DataFrame:
        """Merge layers on read. Partitions share no keys, so same-depth layers are read together."""
        schema = StructType.fromJson(metadata["schema"])

        def read_layers(layers: Sequence[dict | None], kind: str) -> DataFrame:
            names = (name for layer in layers if layer for name in layer[kind])
            reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
            return reader.parquet(
                *(escape_glob_path(f"{self.root}/{name}") for name in names)
            )

        partition_layers = (metadata["parts"][partition] for partition in sorted(parts))
        base_layers, *upsert_layers = zip_longest(_build_layers(), *partition_layers)
        rows = read_layers(base_layers, "rows")
        for layers in upsert_layers:
            unchanged = rows.join(
                read_layers(layers, "replaces"), metadata["key"], "anti"
            )
            rows = read_layers(layers, "rows").unionByName(unchanged)
        return rows


def _build_partition_expr(metadata: dict) -> str:
    return f"pmod(xxhash64({', '.join(metadata['by'])}), {metadata['count']})"


def _build_layers(*folders: str) -> list[dict]:
    """Build a partition's layer list with a single base layer containing `folders`."""
    return [{"rows": list(folders), "replaces": []}]


def _list_folders(metadata: dict, kind: str) -> list[str]:
    return [
        name
        for layers in metadata["parts"].values()
        for layer in layers
        for name in layer[kind]
    ]
