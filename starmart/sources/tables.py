"""Parquet tables with atomic commits and idempotent writes of named batches.

Spark cannot overwrite a folder that it is reading, and an interrupted overwrite leaves a partial
table. Each write therefore goes to a new folder and becomes visible only once a manifest references it:

    <table>/_data/_write=12-5f3a9c1e/txn_year=2024/part-*.parquet
    <table>/_published/12.json

The latest manifest lists the folders that make up the table, and a read is a plain scan of them.
The folders are hidden, so pointing Spark directly at `<table>` cannot mix data from several writes.
Existing files are never modified or deleted. A table supports one writer at a time.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.session import run_concurrently
from starmart.sources.folders import Folder
from starmart.sources.scratch import create_scratch_folder

# Column added by `read_with_partition` that holds each row's partition value as a string.
PARTITION = "_partition"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _Snapshot:
    """Table state at version `number`.

    Committed batches are tracked from version `since`. If `schema` is None, the table does not exist.
    """

    number: int = 0
    since: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    folders: Sequence[str] = ()
    batch: str | None = None
    added: Sequence[str] = ()

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)

    @property
    def partition_column(self) -> str:
        return (
            self.partition_by if self.partition_by in self.columns.names else PARTITION
        )


class Table:
    """A versioned Parquet table. Every write also refreshes the session's temp view named after the table.

    `partition_by` is a column name, or a SQL expression whose value is hidden from readers.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.name = path.rpartition("/")[2]
        self._published = Folder(spark, f"{path}/_published")

    def exists(self) -> bool:
        return self._newest().schema is not None

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self.read_with_partition().drop(PARTITION)

    def read_if_exists(self) -> DataFrame | None:
        return self.read() if self.exists() else None

    def read_with_partition(self) -> DataFrame:
        """Read the current snapshot with the `PARTITION` column, which is null for unpartitioned tables."""
        snapshot = self._newest()
        if snapshot.schema is None:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        return self._scan(snapshot, snapshot.folders)

    def last_batch(self) -> str | None:
        return self._newest().batch

    def partitioning(self) -> str | None:
        return self._newest().partition_by

    def live_folders(self) -> list[str]:
        """Return the current snapshot's folders. A retention policy may delete the others under `_data`."""
        return [f"{self.path}/_data/{folder}" for folder in self._newest().folders]

    def replace(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Create or replace the table, reset its batch history, and return the written rows.

        `audit` receives the written rows before they are visible to readers (write-audit-publish).
        If it raises, the previous version remains current.
        """
        return self._write(
            rows, _empty_snapshot(self._newest(), rows, partition_by), audit=audit
        )

    def append(
        self,
        rows: DataFrame,
        batch: str | None = None,
        partition_by: str | None = None,
        replacing: Collection[str | None] = (),
    ) -> DataFrame:
        """Atomically drop the partitions in `replacing` and append `rows`. Return the written rows.

        Repeating a named `batch` writes nothing and returns the originally committed rows, which
        makes retries idempotent. The first write creates the table using `partition_by`.
        """
        snapshot = self._newest()
        if snapshot.schema is None:
            snapshot = _empty_snapshot(snapshot, rows, partition_by)
        if committed := self._write_of(batch, snapshot):
            return self._scan(committed, committed.added).drop(PARTITION)
        retained_folders = [
            folder
            for folder in snapshot.folders
            if _parse_partition_value(folder) not in replacing
        ]
        return self._write(
            conform_to_schema(rows, snapshot.columns),
            replace(snapshot, folders=retained_folders),
            batch,
        )

    def has_taken(self, batch: str | None) -> bool:
        return self._write_of(batch, self._newest()) is not None

    def compact(self) -> None:
        """Rewrite the table to consolidate the small folders left by repeated appends."""
        self._write(self.read(), replace(self._newest(), folders=()))

    def drop(self) -> None:
        """Mark the table as dropped until the next write. Its files are not deleted."""
        if (snapshot := self._newest()).schema is not None:
            self._publish(_Snapshot(snapshot.number + 1, since=snapshot.number + 1))
            self.spark.catalog.dropTempView(self.name)

    def _write(
        self,
        rows: DataFrame,
        base: _Snapshot,
        batch: str | None = None,
        audit: Callable | None = None,
    ) -> DataFrame:
        folder = f"_write={base.number + 1}-{uuid4().hex[:8]}"
        target = Folder(self.spark, f"{self.path}/_data/{folder}")
        if base.partition_by:
            partitioned = rows.withColumn(
                base.partition_column, F.expr(base.partition_by)
            )
            partitioned.write.partitionBy(base.partition_column).parquet(target.path)
            added = [f"{folder}/{name}" for name in target.names()]
        else:
            rows.write.parquet(target.path)
            added = [folder]
        snapshot = replace(
            base,
            number=base.number + 1,
            folders=[*base.folders, *added],
            batch=batch,
            added=added,
        )
        written_df = self._scan(snapshot, added).drop(PARTITION)
        if audit:
            audit(written_df)
        # The latest manifest records only its own batch, so earlier batches are tracked with marker files.
        if base.batch and not self._published.has(
            marker := _batch_marker_name(base.batch, base)
        ):
            self._published.write_text(marker, str(base.number))
        self._publish(snapshot)
        (self.read() if base.folders else written_df).createOrReplaceTempView(
            f"`{self.name}`"
        )
        return written_df

    def _publish(self, snapshot: _Snapshot) -> None:
        try:
            self._published.write_text(
                f"{snapshot.number}.json", json.dumps(asdict(snapshot))
            )
        except FileExistsError:
            raise RuntimeError(
                f"another job wrote to {self.path} in the meantime"
            ) from None

    def _newest(self) -> _Snapshot:
        """Return the latest snapshot. Versions are contiguous, so a binary search avoids listing all manifests."""

        def is_unused(version: int) -> bool:
            return not self._published.has(f"{version}.json")

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return self._after_write(
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_unused)
            - 1
        )

    def _after_write(self, version: int) -> _Snapshot:
        return (
            _Snapshot(**json.loads(self._published.read_text(f"{version}.json")))
            if version
            else _Snapshot()
        )

    def _write_of(self, batch: str | None, snapshot: _Snapshot) -> _Snapshot | None:
        if batch is None:
            return None
        if self._published.has(marker := _batch_marker_name(batch, snapshot)):
            return self._after_write(int(self._published.read_text(marker)))
        return snapshot if snapshot.batch == batch else None

    def _scan(self, snapshot: _Snapshot, folders: Sequence[str]) -> DataFrame:
        schema = snapshot.columns.add(PARTITION, "string").add("_write", "string")
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/_data")
        df = reader.parquet(*(f"{self.path}/_data/{folder}" for folder in folders))
        partition_expr = (
            f"`{snapshot.partition_column}`" if snapshot.partition_by else "NULL"
        )
        quoted_columns = [
            "`" + name.replace("`", "``") + "`" for name in snapshot.columns.names
        ]
        return df.selectExpr(
            *quoted_columns, f"string({partition_expr}) AS {PARTITION}"
        )


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Validate and select the columns in `schema`. A type mismatch would make the table unreadable."""
    actual_types = dict(rows.dtypes)
    for field in schema:
        expected = field.dataType.simpleString()
        if actual_types.get(field.name) != expected:
            raise ValueError(
                f"column {field.name} must be {expected}, not {actual_types.get(field.name, 'absent')}"
            )
    return rows.select(*schema.names)


def _empty_snapshot(
    previous: _Snapshot, rows: DataFrame, partition_by: str | None
) -> _Snapshot:
    return _Snapshot(
        previous.number, previous.number + 1, rows.schema.jsonValue(), partition_by
    )


def _batch_marker_name(batch: str, snapshot: _Snapshot) -> str:
    if not re.fullmatch(r"[\w-]+", batch):
        raise ValueError(
            f"a batch name holds only letters, digits, '_' and '-': {batch!r}"
        )
    return f"{snapshot.since}-{batch}.batch"


def _parse_partition_value(folder: str) -> str | None:
    value = unquote(folder.partition("/")[2].partition("=")[2])
    return None if value in ("", _NULL_PARTITION) else value


class Warehouse:
    """A folder of tables. Without a `root`, it uses scratch storage that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else create_scratch_folder(spark)

    def __getitem__(self, name: str) -> Table:
        return Table(self.spark, f"{self.root}/{name}")

    def register(self) -> list[str]:
        """Register each table's current snapshot as a temp view and return the table names."""
        names = [
            name
            for name in Folder(self.spark, self.root).names()
            if self[name].exists()
        ]
        for name in names:
            self[name].read().createOrReplaceTempView(f"`{name}`")
        return names

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Create or replace independent tables concurrently and return the written rows by table name."""
        writes = {name: partial(self[name].replace, df) for name, df in tables.items()}
        return run_concurrently(self.spark, writes)

    def append_all(self, tables: Mapping[str, DataFrame], batch: str) -> None:
        """Append one batch to several tables concurrently. Each append is idempotent."""
        writes = {
            name: partial(self[name].append, df, batch) for name, df in tables.items()
        }
        run_concurrently(self.spark, writes)
