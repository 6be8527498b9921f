"""Parquet tables with declared schemas, and their overwrite, upsert and append operations.

A table is a plain Parquet directory that any Spark session can read. Each table supports one writer at a time. New data
is written to a temporary directory and moved into place once complete, so a failed write leaves the table unchanged and
the next write finishes an interrupted commit. Overwritten data is archived in ``_replaced``; nothing is ever deleted.
"""

import random
import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod, struct, trunc, xxhash64

from lendmart.operators.joins import null_safe_join
from lendmart.operators.ranges import RANGE_COLUMN, group_sizes, partition_into_ranges
from lendmart.storage import files
from lendmart.storage.scratch import cached

PERIOD, BUCKET = "period", "bucket"
BATCH_COLUMNS = "stream string, batch_id bigint"

# A partition value: a period start date, a bucket number, or None for rows with a null date.
Partition = date | int | None

_NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
_WHOLE, _PARTS = "whole", "parts"


class SchemaMismatch(ValueError):
    """Raised when a DataFrame doesn't match the table's declared schema."""


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and partitioning.

    If ``partition_by`` is set, the table is partitioned by that column's month or year, or by its hash
    if ``buckets`` is also set.
    """

    description: str
    columns: dict[str, str]
    partition_by: str | None = None
    partition_unit: str = "month"
    buckets: int | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def partition_column(self) -> str:
        return BUCKET if self.buckets else PERIOD

    def partition(self) -> Column:
        if self.buckets:
            return pmod(xxhash64(self.partition_by), self.buckets).cast("int")
        return trunc(self.partition_by, self.partition_unit)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in order, without casting. Raise on a missing column or type mismatch."""
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{name} is {actual_types.get(name, 'missing')}, declared {data_type}"
            for name, data_type in self.columns.items()
            if actual_types.get(name) != data_type
        ]
        if mismatches:
            raise SchemaMismatch("; ".join(mismatches))
        return df.selectExpr(*self.columns)


class Table:
    """A Parquet table defined by a path and a ``TableSpec``."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec
        parent, _, name = path.rpartition("/")
        self._journal = f"{parent}/_journal/{name}"
        self._journal_state = f"{self._journal}.state"
        self._replaced = f"{parent}/_replaced/{name}"

    def exists(self) -> bool:
        """Return whether any write has completed, even if ``recover`` has yet to publish it."""
        return files.exists(self.spark, f"{self.path}/_SUCCESS") or self.is_pending()

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table or the given partitions.

        Returns an empty DataFrame before the first write, and raises if a commit is pending.
        """
        if self.is_pending():
            raise RuntimeError(
                f"The last load of {self.path} hasn't finished; run it again."
            )
        paths = (
            [self.path]
            if partitions is None
            else list(map(self._folder, self._present(partitions)))
        )
        return files.read_existing(self.spark, paths, self.spec.ddl).drop(
            self.spec.partition_column
        )

    def periods(self) -> list[date]:
        """Return the sorted start dates of the date partitions, parsed from their directory names."""
        name_parts = [
            name.partition("=") for name in files.list_names(self.spark, self.path)
        ]
        return sorted(
            date.fromisoformat(value)
            for column, _, value in name_parts
            if column == PERIOD and value != _NULL_PARTITION_NAME
        )

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Collect the distinct partition values of ``df``. The result is bounded by the period or bucket count."""
        return {
            partition
            for (partition,) in df.select(self.spec.partition()).distinct().collect()
        }

    def draft(self) -> "Table":
        """Return a temporary table with the same spec, invisible to readers until committed with ``adopt``."""
        return Table(self.spark, f"{self._journal}/{uuid.uuid4().hex}", self.spec)

    def adopt(self, draft: "Table") -> None:
        """Commit a fully written ``draft``, replacing the whole table."""
        self._commit(draft, _WHOLE)

    def replace(self, df: DataFrame, *, laid_out: bool = False) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself.

        Set ``laid_out`` to skip the shuffle when each task already holds only a few of the table's partitions.
        """
        self.adopt(self._drafted(df, laid_out))

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[Partition] = ()
    ) -> None:
        """Overwrite the partitions present in ``df``, and truncate any of ``partitions`` that receive no rows."""
        self.recover()
        draft = self._drafted(df)
        for partition in partitions:
            files.make_folder(self.spark, draft._folder(partition))
        self._commit(draft, _PARTS if self.exists() else _WHOLE)

    def replace_where(self, condition: Column, df: DataFrame) -> None:
        """Replace the rows matching ``condition`` with ``df``. This is a full rewrite, intended for small tables."""
        self.recover()
        self.replace(self.read().filter(~condition).unionByName(self.spec.conform(df)))

    def upsert(
        self, updates: DataFrame, key: str, precedence: Sequence[str] = ()
    ) -> None:
        """Insert or update rows by ``key``. ``updates`` must contain one row per key.

        With ``precedence``, an existing row is replaced only if the update is greater in those columns. The key
        must determine the partition, because only the partitions present in ``updates`` are read and rewritten.
        """
        self.recover()
        if not self.exists():
            self.replace(updates)
            return
        with cached(self.spec.conform(updates)) as updates:
            partitions = self.partitions_of(updates)
            if not partitions:
                return
            existing = self.read(partitions)
            if precedence:
                version = struct(*precedence)
                existing_versions = existing.select(
                    col(key).alias("_key"), version.alias("_version")
                )
                is_outdated = (col(key) == col("_key")) & (version <= col("_version"))
                updates = updates.join(existing_versions, is_outdated, "left_anti")
            self._commit(
                self._drafted(self._overlaid(existing, updates, key), laid_out=True),
                _PARTS,
            )

    def add_missing(self, df: DataFrame) -> None:
        """Append the rows that aren't already in the table."""
        self.recover()
        self._append(
            null_safe_join(
                self.spec.conform(df), self.read(), list(self.spec.columns), "left_anti"
            )
        )

    def recover(self) -> None:
        """Finish an interrupted commit. Call this before deriving an update from the table."""
        if self.is_pending():
            self._publish_journal()

    def is_pending(self) -> bool:
        """Return whether a commit is incomplete, in which case rows may be missing."""
        return self._pending_change() is not None

    def _pending_change(self) -> re.Match | None:
        return re.fullmatch(
            rf"({_WHOLE}|{_PARTS}) (\w{{32}})",
            files.read_text(self.spark, self._journal_state) or "",
        )

    def _overlaid(self, existing: DataFrame, updates: DataFrame, key: str) -> DataFrame:
        """Merge ``updates`` into ``existing`` by key. One shuffle both matches keys and partitions the output."""
        combined = existing.withColumn("_is_new", lit(False)).unionByName(
            updates.withColumn("_is_new", lit(True))
        )
        range_keys = ["_partition", key]
        sizes = group_sizes(combined, self.spec.partition())
        partitioned = partition_into_ranges(
            combined.withColumn("_partition", self.spec.partition()),
            sizes.total(),
            range_keys,
            sizes,
        )
        flagged = partitioned.withColumn(
            "_has_new",
            F.max("_is_new").over(Window.partitionBy(*range_keys, RANGE_COLUMN)),
        )
        return flagged.filter(col("_is_new") | ~col("_has_new") | isnull(key))

    def _drafted(self, df: DataFrame, laid_out: bool = False) -> "Table":
        draft = self.draft()
        draft._append(self.spec.conform(df), laid_out)
        return draft

    def _commit(self, draft: "Table", scope: str) -> None:
        files.write_text(
            self.spark, self._journal_state, f"{scope} {draft.path.rpartition('/')[2]}"
        )
        self._publish_journal()

    def _publish_journal(self) -> None:
        """Move the pending draft's remaining data into the table. Safe to retry after a failure at any step."""
        scope, commit_id = self._pending_change().groups()
        draft_path = f"{self._journal}/{commit_id}"
        archive_path = f"{self._replaced}/{commit_id}"
        names = files.list_names(self.spark, draft_path)
        for subpath in (
            [""]
            if scope == _WHOLE and names
            else [f"/{name}" for name in names if "=" in name]
        ):
            if files.exists(self.spark, self.path + subpath):
                files.move(self.spark, self.path + subpath, archive_path + subpath)
            files.move(self.spark, draft_path + subpath, self.path + subpath)
        files.write_text(self.spark, self._journal_state, "")
        self.spark.catalog.refreshByPath(self.path)

    def _folder(self, partition: Partition) -> str:
        return f"{self.path}/{self.spec.partition_column}={_NULL_PARTITION_NAME if partition is None else partition}"

    def _present(self, partitions: Iterable[Partition]) -> list[Partition]:
        """Filter ``partitions`` to those that exist, using a single directory listing."""
        existing_paths = {
            f"{self.path}/{name}" for name in files.list_names(self.spark, self.path)
        }
        return [
            partition
            for partition in partitions
            if self._folder(partition) in existing_paths
        ]

    def _append(self, df: DataFrame, laid_out: bool = False) -> None:
        writer = df.write
        partition_column = self.spec.partition_column
        if self.spec.partition_by:
            df = df.withColumn(partition_column, self.spec.partition())
            # Rebalancing evens out file sizes by coalescing small partitions and splitting large ones.
            writer = (
                df if laid_out else df.hint("rebalance", partition_column)
            ).write.partitionBy(partition_column)
            # Hexadecimal keys make up much of a large table. Zstandard halves them; Snappy doesn't compress them.
            writer.option("compression", "zstd")
        # With the default attempt ID, this commit would also publish the output of a killed run's completed tasks.
        writer.option(
            "mapreduce.job.application.attempt.id", random.randrange(1, 2**31)
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").mode(
            "append"
        ).parquet(self.path)


class MonthlyLog(Table):
    """Streaming state partitioned by month. Each micro-batch appends its rows, tagged with its ``batch_id``.

    ``deduplicate`` must reduce any set of rows to those that readers need, so duplicates from a replay are harmless.
    It is used to compact a partition once the file count exceeds what its size requires by over ``max_extra_files``.
    """

    _FILE_BYTES = 16 << 20

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        deduplicate: Callable[[DataFrame], DataFrame],
        max_extra_files: int = 16,
    ):
        super().__init__(
            spark, path, replace(spec, columns=spec.columns | {"batch_id": "bigint"})
        )
        self._reduce = deduplicate
        self._spare_files = max_extra_files

    def compact(self, batch_id: int, months: Iterable[date | None]) -> None:
        """Compact any of the given months that have too many small files. Call this before appending the batch.

        DataFrames previously read from the compacted partitions become stale.
        """
        self.recover()
        if fragmented_months := list(filter(self._is_crowded, self._present(months))):
            self.replace_partitions(
                self._reduce(self.read_before(batch_id, fragmented_months)),
                fragmented_months,
            )

    def append(
        self, df: DataFrame, batch_id: int, months: Iterable[date | None] = ()
    ) -> None:
        """Compact the given months if needed, then append the batch."""
        self.compact(batch_id, months)
        self._append(
            self.spec.conform(df.withColumn("batch_id", lit(batch_id).cast("bigint")))
        )

    def read_before(self, batch_id: int, months: Iterable[date | None]) -> DataFrame:
        self.recover()
        return self.read(months).filter(col("batch_id") < batch_id)

    def _is_crowded(self, month: date | None) -> bool:
        excess_files = (
            len(files.list_names(self.spark, self._folder(month))) - self._spare_files
        )
        return (
            excess_files > 0
            and excess_files
            > files.size_in_bytes(self.spark, self._folder(month)) / self._FILE_BYTES
        )


class BatchLog:
    """An append-only table partitioned by stream and micro-batch. A replayed batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec

    def write(self, df: DataFrame, stream: str, batch_id: int) -> DataFrame:
        """Write a micro-batch to its partition and read it back."""
        batch_table = Table(
            self.spark, f"{self.path}/stream={stream}/batch_id={batch_id}", self.spec
        )
        batch_table.replace(df)
        return batch_table.read()

    def read(self) -> DataFrame:
        """Read all batches from all streams."""
        df = files.read_existing(
            self.spark, [self.path], f"{self.spec.ddl}, {BATCH_COLUMNS}"
        )
        return df.select(*self.spec.columns)
