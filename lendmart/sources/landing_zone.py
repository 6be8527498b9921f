"""The landing zone: a directory or bucket that stores each JSON document as a file named by its object key."""

import re
import uuid
from collections.abc import Iterable, Iterator

from pyarrow import RecordBatch, fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, replace, substr, try_url_decode

from lendmart.session import clone_session
from lendmart.sources.extracts import STREAM_OPTIONS
from lendmart.storage import files

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Characters to percent-encode in file names. Otherwise Spark would skip the file or parse its name as a glob
# or URI scheme, or the key would allow path traversal. Ordinary keys are stored unchanged.
_UNSAFE_IN_PATH = r"[%:\\*?\[\]{}\x00-\x1f]|(?:^|(?<=/))[._/]|[/_]\Z"


class LandingZone:
    """Documents stored under a root path, read as rows of ``object_key``, ``landed_at`` and ``jsontext``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        files.make_folder(spark, root)

    def read(self, subdirs: Iterable[str] = ("",)) -> DataFrame:
        """Batch-read the documents, optionally limited to ``subdirs``. File contents are loaded only if used."""
        paths = [f"{self.root}/{subdir}" for subdir in subdirs]
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        return self._as_documents(
            files.read_existing(self.spark, paths, _FILE_SCHEMA, reader)
        )

    def stream(self) -> DataFrame:
        """Stream documents as they arrive."""
        # By default, Spark would launch a separate listing task for each file in a batch.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        session = clone_session(
            self.spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism},
        )
        reader = session.readStream.format("binaryFile").schema(_FILE_SCHEMA)
        return self._as_documents(
            reader.options(recursiveFileLookup="true", **STREAM_OPTIONS).load(self.root)
        )

    def put(self, documents: DataFrame, overwrite: bool = False) -> None:
        """Write each row's ``jsontext`` under its ``object_key``, from the executors.

        Spark's built-in writers generate their own file names, so tasks write through Arrow's file systems. Each
        file is written to a temporary path and renamed once complete, which makes task retries idempotent.
        """
        root, unsafe_pattern = self.root, _UNSAFE_IN_PATH

        # Self-contained so that executors don't need this package installed.
        def write_files(batches: Iterator[RecordBatch]) -> Iterator[RecordBatch]:
            if root.startswith("file:"):
                file_system = fs.LocalFileSystem()
                base_path = root.removeprefix("file:")
            else:
                file_system, base_path = fs.FileSystem.from_uri(
                    re.sub("^s3[an]:", "s3:", root)
                )
            for batch in batches:
                for key, text in zip(
                    batch["object_key"].to_pylist(), batch["jsontext"]
                ):
                    path = f"{base_path}/" + re.sub(
                        unsafe_pattern, lambda match: f"%{ord(match[0]):02X}", key
                    )
                    if not overwrite and file_system.get_file_info(path).is_file:
                        continue
                    parent_dir = path.rpartition("/")[0]
                    file_system.create_dir(parent_dir)
                    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
                    with file_system.open_output_stream(temp_path) as stream:
                        stream.write(text.as_buffer())
                    file_system.move(temp_path, path)
                yield batch.select(["object_key"])

        processed_keys = documents.select("object_key", "jsontext").mapInArrow(
            write_files, "object_key string"
        )
        processed_keys.write.format("noop").mode("append").save()

    def _as_documents(self, df: DataFrame) -> DataFrame:
        relative_path = substr("path", lit(len(self.root) + 2))
        # The name of an externally written file can contain a percent sign that isn't a valid escape.
        key = coalesce(
            try_url_decode(replace(relative_path, lit("+"), lit("%2B"))), relative_path
        )
        mtime_utc = expr(
            "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ '1970-01-01')"
        )
        return df.select(
            key.alias("object_key"),
            mtime_utc.alias("landed_at"),
            expr("string(content) AS jsontext"),
        )
