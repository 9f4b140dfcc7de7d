"""A store of named tables under one root folder, with atomic commits.

Plain Parquet has no transactions, yet a load must commit its dimensions and facts atomically. Each write therefore
goes to its own folder, and a small versioned JSON manifest maps tables to folders. Readers use the latest manifest;
a job that stops before writing it has committed nothing. Updates are copy-on-write and replace whole partitions, so
a read is always a plain scan. Parquet files are never modified or deleted, which gives readers snapshot isolation.
A store supports one writer at a time.

A folder that simply holds feeds or warehouse tables as `NAME.parquet` is also a valid store.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.runtime import create_scratch_dir, stage
from tillhouse.schemas import LAYOUTS, TABLES, TableLayout
from tillhouse.sources.exports import CSV_OPTIONS, overwrite_csv
from tillhouse.sources.folders import Folder

FORMAT_OPTIONS = {"parquet": {}, "csv": CSV_OPTIONS}
VERSIONS_DIR = "_versions"

# An append that leaves a partition with more folders than this triggers compaction of the small ones.
MAX_FOLDERS = 12


@dataclass(frozen=True)
class _TableMetadata:
    """A table's manifest entry: its schema, layout and data folders.

    `more_columns` lists the stored columns that are not in the declared `schema`. `added` lists the folders appended
    in this version, or is None if the version updated or deleted any rows.
    """

    schema: dict
    layout: TableLayout | None = None
    file_format: str = "parquet"
    parts: list[str] = field(default_factory=list)
    more_columns: list[dict] = field(default_factory=list)
    added: list[str] | None = field(default_factory=list)

    @property
    def stored_schema(self) -> StructType:
        return StructType.fromJson(
            {"fields": self.schema["fields"] + self.more_columns}
        )


class Store:
    """A snapshot of tables and progress markers as of opening the store, plus writes made through this instance."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the store at `root` or, if omitted, create a temporary store that lasts until the application exits."""
        self.spark = spark
        self._folder = Folder(spark, root or create_scratch_dir(spark, "store"))
        self.root = self._folder.uri
        self.version = 0
        self._in_transaction = False
        self._load_newest()

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all writes in the block atomically, or roll back on failure. Transactions may be nested."""
        if self._in_transaction:
            yield
            return
        self._load_newest()
        snapshot = dict(self._tables), dict(self._marks)
        self._in_transaction = True
        try:
            yield
            if (self._tables, self._marks) != snapshot:
                self._publish()
        except BaseException:
            self._tables, self._marks = snapshot
            raise
        finally:
            self._in_transaction = False

    def has(self, name: str) -> bool:
        """Return whether the table exists, even if it is empty."""
        return name in self._tables or (
            name in TABLES and self._folder.has(f"{name}.parquet")
        )

    def folders(self, name: str) -> list[str]:
        """Return the URIs of the table's current data folders."""
        return self._locate(self._table(name).parts)

    def read(
        self,
        name: str,
        schema: StructType | None = None,
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table or selected partitions, using the declared schema unless one is given."""
        table = self._table(name)
        return self._scan(table, table.parts, schema, partitions)

    def added(self, name: str) -> DataFrame:
        """Return the rows appended by the current transaction, or all rows if it otherwise modified the table."""
        table = self._table(name)
        return self._scan(table, table.parts if table.added is None else table.added)

    def create(
        self, name: str, schema: StructType, layout: TableLayout | None = None
    ) -> None:
        """Create an empty table if it does not exist. A layout registered in `LAYOUTS` takes precedence."""
        with self.transaction():
            if not self.has(name):
                self._tables[name] = _TableMetadata(
                    schema.jsonValue(), LAYOUTS.get(name, layout)
                )

    def adopt(self, source: "Store", names: Iterable[str], prefix: str = "") -> None:
        """Shallow-clone missing tables from another store. The source data is never copied or modified."""
        with self.transaction():
            for name in names:
                if source.has(name) and not self.has(prefix + name):
                    table = source._table(name)
                    parts = (
                        table.parts
                        if source.root == self.root
                        else source._locate(table.parts)
                    )
                    self._tables[prefix + name] = replace(
                        table, parts=parts, added=None
                    )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed, and return them as stored."""
        with self.transaction():
            self.create(name, df.schema)
            prior_added = self._table(name).added
            new_parts = self._replace(name, [], df)
            table = self._tables[name]
            if parts_to_compact := self._small_parts_of_crowded_partitions(table.parts):
                self._replace(
                    name,
                    parts_to_compact,
                    self._scan(table, parts_to_compact, table.stored_schema),
                )
            self._tables[name] = replace(
                self._tables[name],
                added=None if prior_added is None else prior_added + new_parts,
            )
        return self._scan(table, new_parts, df.schema)

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return it as stored, preserving its layout and any schema registered in `TABLES`."""
        with self.transaction():
            layout = self._table(name).layout if self.has(name) else LAYOUTS.get(name)
            self._tables[name] = _TableMetadata(
                TABLES.get(name, df.schema).jsonValue(), layout
            )
            self._replace(name, [], df)
        return self.read(name)

    def upsert(self, name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert and return the rows of `df`, replacing all existing rows with matching keys (null-safe).

        Only the partitions of the incoming rows are rewritten, so the keys must determine the partition.
        """
        with self.transaction():
            self.create(name, df.schema)
            if not self._table(name).parts:
                return self.append(name, df)
            df, join_key = stage(df, read_in=self.spark), F.struct(*keys).alias("_key")

            def merge(existing: DataFrame) -> DataFrame:
                unmatched = (
                    existing.select("*", join_key)
                    .join(df.select(join_key), "_key", "left_anti")
                    .drop("_key")
                )
                return unmatched.unionByName(df, allowMissingColumns=True)

            self.rewrite(name, df, merge)
        return df

    def rewrite(
        self,
        name: str,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions that `affected_df` maps to by applying `transform` to their existing rows.

        Nothing is written if `affected_df` is empty. An unpartitioned folder is rewritten in full.
        """
        with self.transaction():
            table = self._table(name)
            if (
                partitions := affected_df.selectExpr(
                    table.layout.value if table.layout else "0"
                )
                .distinct()
                .collect()
            ):
                old_parts = _prune_partitions(
                    table.parts, [value for (value,) in partitions]
                )
                self._replace(
                    name,
                    old_parts,
                    transform(self._scan(table, old_parts, table.stored_schema)),
                )

    def export(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the CSV files in the folder `name`, which other tools can read directly, and return their rows.

        Every run uses the same folder, so unlike a Parquet table it changes before the transaction commits.
        """
        with self.transaction():
            overwrite_csv(df, f"{self.root}/{name}")
            self._tables[name] = _TableMetadata(
                df.schema.jsonValue(), file_format="csv", parts=[name], added=None
            )
        return self.read(name)

    def truncate(self, name: str) -> None:
        """Remove all rows from a table, preserving its schema."""
        with self.transaction():
            self._tables[name] = replace(self._table(name), parts=[], added=None)

    def drop(self, name: str) -> None:
        """Remove a table from the manifest, if present. Its data files are not deleted."""
        with self.transaction():
            self._tables.pop(name, None)

    def mark(self, name: str) -> Any:
        """Return the latest value of a progress marker, or None if it is not set."""
        return self._marks.get(name)

    def set_mark(self, name: str, value: Any) -> None:
        """Set a progress marker to a JSON value. Inside a transaction it is committed atomically with the data."""
        with self.transaction():
            self._marks[name] = value

    def clear_marks(self, prefix: str) -> None:
        """Delete all progress markers whose names start with the prefix."""
        with self.transaction():
            self._marks = {
                name: value
                for name, value in self._marks.items()
                if not name.startswith(prefix)
            }

    def _load_newest(self) -> None:
        """Load the latest manifest. Versions are contiguous, so an exponential search avoids a directory listing."""
        step = 1
        while step:
            if self._folder.has(_version_file_path(self.version + step)):
                self.version, step = self.version + step, step * 2
            else:
                step //= 2
        manifest = (
            json.loads(self._folder.read_text(_version_file_path(self.version)))
            if self.version
            else {}
        )
        self._tables = {
            name: _TableMetadata(
                **table
                | {
                    "layout": table["layout"] and TableLayout(**table["layout"]),
                    "added": [],
                }
            )
            for name, table in manifest.get("tables", {}).items()
        }
        self._marks = manifest.get("marks", {})

    def _publish(self) -> None:
        tables = {name: asdict(table) for name, table in self._tables.items()}
        manifest = {"version": self.version + 1, "tables": tables, "marks": self._marks}
        self._folder.create_text(
            _version_file_path(self.version + 1), json.dumps(manifest)
        )
        self.version += 1

    def _table(self, name: str) -> _TableMetadata:
        if not self.has(name):
            raise LookupError(f"{self.root} holds no table {name!r}")
        return self._tables.get(name) or _TableMetadata(
            TABLES[name].jsonValue(), LAYOUTS.get(name), parts=[f"{name}.parquet"]
        )

    def _locate(self, parts: Iterable[str]) -> list[str]:
        """Resolve parts to URIs. A store's own parts are relative so it can be moved; cloned parts are absolute."""
        return [part if ":" in part else f"{self.root}/{part}" for part in parts]

    def _replace(
        self, name: str, old_parts: Collection[str], df: DataFrame
    ) -> list[str]:
        """Replace a table's `old_parts` with the rows of `df` and return the new folders, one per partition."""
        table = self._table(name)
        folder = f"{name}/write=v{self.version + 1:010d}-{uuid.uuid4().hex[:12]}"
        if table.layout:
            _write_partitions(df, table.layout, f"{self.root}/{folder}")
            new_parts = [
                f"{folder}/{entry}"
                for entry in self._folder.entries(folder)
                if _parse_partition_value(entry)
            ]
        else:
            df.write.parquet(f"{self.root}/{folder}")
            new_parts = [folder]
        stored_names = table.stored_schema.names
        extra_columns = table.more_columns + [
            col.jsonValue() for col in df.schema if col.name not in stored_names
        ]
        parts = [part for part in table.parts if part not in old_parts] + new_parts
        self._tables[name] = replace(
            table, parts=parts, more_columns=extra_columns, added=None
        )
        return new_parts

    def _small_parts_of_crowded_partitions(self, parts: Sequence[str]) -> list[str]:
        """Select the folders to compact in partitions with more than `MAX_FOLDERS` folders.

        Beyond the two smallest, a folder is selected only if it is at most twice the combined size of those already
        selected in its partition, so that a small load avoids rewriting a large one.
        """
        by_partition: dict[str | None, list[str]] = {}
        for part in parts:
            if not is_plain(part):
                by_partition.setdefault(_parse_partition_value(part), []).append(part)
        parts_to_compact = []
        for candidates in (
            folders for folders in by_partition.values() if len(folders) > MAX_FOLDERS
        ):
            sizes = [
                Folder(self.spark, folder).size() for folder in self._locate(candidates)
            ]
            selected_bytes = 0
            for rank, (size, part) in enumerate(
                sorted(zip(sizes, candidates, strict=True))
            ):
                if rank < 2 or size <= 2 * selected_bytes:
                    parts_to_compact.append(part)
                    selected_bytes += size
        return parts_to_compact

    def _scan(
        self,
        table: _TableMetadata,
        parts: Sequence[str],
        schema: StructType | None = None,
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the parts with one scan per base path. An external `NAME.parquet` may have its own partitioning."""
        schema = schema or StructType.fromJson(table.schema)
        by_base_path: dict[str, list[str]] = {}
        for folder in self._locate(
            parts if partitions is None else _prune_partitions(parts, partitions)
        ):
            by_base_path.setdefault(folder.rsplit("/write=", 1)[0], []).append(folder)

        def scan(base_path: str, folders: list[str]) -> DataFrame:
            reader = self.spark.read.format(table.file_format).options(
                **FORMAT_OPTIONS[table.file_format]
            )
            is_partitioned = _parse_partition_value(folders[0]) is not None
            df = reader.load(
                folders,
                schema=schema,
                **({"basePath": base_path} if is_partitioned else {}),
            )
            if partitions is not None:
                partition_expr = (
                    table.layout.column if is_partitioned else table.layout.value
                )
                df = df.filter(
                    f"{partition_expr} IN ({', '.join(map(str, partitions)) or 'NULL'})"
                )
            return df.selectExpr(*schema.names)

        scans = [scan(*group) for group in by_base_path.items()]
        return (
            reduce(DataFrame.union, scans) if scans else empty_table(self.spark, schema)
        )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from the store at `folder`."""
    return Store(spark, folder).read(name)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so that joins against it are optimized away."""
    null_columns = (
        f"CAST(NULL AS {col.dataType.simpleString()}) AS {col.name}" for col in schema
    )
    return spark.range(1).selectExpr(*null_columns).limit(0)


def is_plain(folder: str) -> bool:
    """Return whether a table folder is an external `NAME.parquet` that was not written by this library."""
    return folder.endswith(".parquet")


def _version_file_path(version: int) -> str:
    return f"{VERSIONS_DIR}/{version:010d}.json"


def _parse_partition_value(folder: str) -> str | None:
    """Parse the partition value from a folder name, or return None if it is not a partition folder."""
    col, _, value = folder.rpartition("/")[2].partition("=")
    return value if value and col != "write" else None


def _prune_partitions(
    parts: Sequence[str], partitions: Collection[int | None]
) -> list[str]:
    """Return the folders that may contain rows from the given partitions."""
    target_values = {
        None,
        *(
            "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)
            for value in partitions
        ),
    }
    return [part for part in parts if _parse_partition_value(part) in target_values]


def _write_partitions(df: DataFrame, layout: TableLayout, folder: str) -> None:
    """Write partitioned Parquet. Rebalancing gives a small partition one file and splits a large one across tasks."""
    rebalanced = df.withColumn(layout.column, F.expr(layout.value)).hint(
        "rebalance", layout.column
    )
    bloom_options = {
        f"parquet.bloom.filter.enabled#{col}": True for col in layout.bloom_filters
    }
    writer = rebalanced.sortWithinPartitions(
        layout.column, *layout.sort_by
    ).write.partitionBy(layout.column)
    writer.options(**bloom_options).option(
        "parquet.bloom.filter.adaptive.enabled", True
    ).parquet(folder)
