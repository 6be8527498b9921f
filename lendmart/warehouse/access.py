"""Read and write warehouse tables stored under one root directory: ``<root>/<schema>/<table>``."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lendmart.models.records import from_staging_columns
from lendmart.operators.joins import union_all
from lendmart.portfolios import PORTFOLIOS
from lendmart.sources.landing_zone import LandingZone
from lendmart.storage import files
from lendmart.storage.scratch import new_scratch_path
from lendmart.storage.table import BatchLog, Table
from lendmart.warehouse.layout import LOGS, TABLES

_MARKER = "_lendmart"


def is_warehouse(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, f"{path}/{_MARKER}")


class Warehouse:
    """Provides access to the declared tables. If no root is given, creates an empty warehouse in shared scratch space.

    Loads overwrite tables, so a warehouse can only be initialized in an empty directory. This prevents data loss
    from a mistyped root.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else new_scratch_path(spark, "warehouse")
        entries = files.list_names(spark, self.root)
        if not entries:
            files.write_text(spark, f"{self.root}/{_MARKER}", "")
        elif _MARKER not in entries:
            raise FileExistsError(f"{self.root} is neither a warehouse nor empty.")

    def table(self, name: str) -> Table:
        return Table(self.spark, self.path(name), TABLES[name])

    def log(self, name: str) -> BatchLog:
        return BatchLog(self.spark, self.path(name), LOGS[name])

    def read(self, name: str) -> DataFrame:
        """Read a table or log, returning an empty DataFrame if it hasn't been written yet."""
        return self.log(name).read() if name in LOGS else self.table(name).read()

    def require(self, *names: str) -> None:
        """Raise if any table is missing or partially written, since incomplete data would give wrong results."""
        if pending := [name for name in names if self.table(name).is_pending()]:
            raise RuntimeError(
                f"The last load of {', '.join(pending)} hasn't finished; run it again."
            )
        if missing := [name for name in names if not self.table(name).exists()]:
            raise FileNotFoundError(f"{self.root} has no {', '.join(missing)} yet.")

    def publish(self, name: str, df: DataFrame, *, laid_out: bool = False) -> DataFrame:
        """Overwrite a table with the DataFrame and return the stored result."""
        self.table(name).replace(df, laid_out=laid_out)
        return self.read(name)

    @contextmanager
    def spooled(self, df: DataFrame) -> Iterator[DataFrame]:
        """Materialize a DataFrame of full documents to temporary Parquet files for the duration of the context.

        Spark's cache would store the document text uncompressed and load it for every action, even when unused.
        """
        with files.temporary_folder(self.spark, f"{self.root}/_spool") as temp_dir:
            df.write.mode("append").parquet(temp_dir)
            yield self.spark.read.schema(df.schema).parquet(temp_dir)

    def path(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/')}"

    def holds(self, name: str) -> bool:
        """Return whether anything has been written to a schema or table."""
        return files.exists(self.spark, self.path(name))

    def staged_records(self) -> DataFrame:
        """Return the union of both portfolios' staging tables, using warehouse column names."""
        return union_all(
            from_staging_columns(self.read(f"staging.{p.slug}_snapshots"), p)
            for p in PORTFOLIOS
        )

    def landing_zone(self) -> LandingZone:
        return LandingZone(self.spark, f"{self.root}/landing")

    def new_export(self, name: str) -> str:
        """Return a unique export path so that earlier exports are never overwritten."""
        return f"{self.root}/exports/{name}-{uuid.uuid4().hex}"

    def stream_folder(self, stream_name: str) -> str:
        """Return the directory for a stream's checkpoint and internal tables, which are only valid together."""
        return f"{self.root}/streams/{stream_name}"


class DraftWarehouse(Warehouse):
    """A view of a warehouse in which the named tables start empty, and stay hidden from readers until released."""

    def __init__(self, warehouse: Warehouse, names: Iterable[str]):
        super().__init__(warehouse.spark, warehouse.root)
        self._drafts = {name: warehouse.table(name).draft() for name in names}

    def path(self, name: str) -> str:
        return self._drafts[name].path if name in self._drafts else super().path(name)

    def release(self) -> None:
        """Replace the published tables with their drafts by renaming directories. All drafts must be fully written."""
        self.require(*self._drafts)
        drafts, self._drafts = self._drafts, {}
        for name, draft in drafts.items():
            self.table(name).adopt(draft)
