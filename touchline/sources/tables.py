"""Stored tables and CSV export.

`TableStore` keeps each table in its own folder under one root. What storage
holds decides everything, so any process that opens the same root sees the same
tables. Every write of a whole table goes to a new version folder, is checked
there and then published by an empty marker file; readers keep the version
they began with, and a write that stops part way changes nothing. Partitioned
tables are written in place, one partition at a time; they suit few partitions, as
each has its own folder and files. Tables that are loaded in many small batches are
changed with `replace`.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from touchline.session import fresh_dir

PUBLISHED = "_published"
#: up to 200 parts Spark writes shuffled rows without sorting them in memory
SHUFFLE_PARTS = 200
SPLIT_SIZE = "32m"


class CheckFailed(RuntimeError):
    """A table failed a check; it was not published."""


@dataclass(frozen=True)
class TableStore:
    spark: SparkSession
    root: str
    fmt: str = "parquet"

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _files(self, path: str):
        """Hadoop's file system and path object for `path`."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()), hadoop

    def _version(self, name: str) -> str | None:
        """The version of a table published last, or None."""
        files, folder = self._files(f"{self.path(name)}/{PUBLISHED}")
        if not files.exists(folder):
            return None
        return max(status.getPath().getName() for status in files.listStatus(folder))

    def exists(self, name: str) -> bool:
        files, folder = self._files(self.path(name))
        return files.exists(folder) and (self._version(name) is not None or files.exists(self._files(f"{self.path(name)}/_SUCCESS")[1]))

    def write(
        self, df: DataFrame, name: str, partition_by: list[str] | None = None, check: Callable[[DataFrame], str | None] | None = None
    ) -> int:
        """Replace table `name` with `df`; returns the rows written.

        `check` gets the written rows and returns a problem or None; with a
        problem the old version stays and `CheckFailed` is raised. With
        `partition_by` only the partitions present in `df` are replaced, so
        reloading one batch leaves the others.
        """
        if partition_by:
            # The rows of a partition meet before the write; else every task writes a file for every partition.
            written = Observation()
            together = df.hint("rebalance", *[F.col(c) for c in partition_by]).observe(written, F.count(F.lit(1)).alias("rows"))
            writer = together.write.format(self.fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy(*partition_by).save(self.path(name))
            return written.get.get("rows", 0)
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        df.write.format(self.fmt).save(f"{self.path(name)}/{version}")
        written = self.spark.read.format(self.fmt).load(f"{self.path(name)}/{version}")
        problem = check(written) if check else None
        if problem:
            raise CheckFailed(f"{name}: {problem}")
        files, marker = self._files(f"{self.path(name)}/{PUBLISHED}/{version}")
        files.create(marker).close()
        return written.count()

    def replace(self, df: DataFrame, name: str, key: str) -> int:
        """Replace the rows of table `name` that have a value of `key` present in `df`; returns the rows written.

        The rows become a new version beside the others, with the list of their
        values, and reading takes each value's rows from the last version that has
        it. So the number of files follows the size of `df`, not the number of values,
        and no rows are shuffled. Files are sorted by `key`, so that readers of few values skip most of them.
        """
        version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        rows, keys = (f"{self.path(name)}/{kind}/_version={version}" for kind in ("rows", "keys"))
        with small_tasks(self.spark):
            df.sortWithinPartitions(key).write.format(self.fmt).save(rows)
        written = self.spark.read.schema(df.schema).format(self.fmt).load(rows)
        written.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).write.format(self.fmt).save(keys)
        files, marker = self._files(f"{self.path(name)}/{PUBLISHED}/{version}")
        files.create(marker).close()
        return self.spark.read.format(self.fmt).load(keys).agg(F.sum("_rows")).first()[0] or 0

    def _read_replaced(self, name: str) -> DataFrame:
        """The rows of a table changed with `replace`."""
        files, folder = self._files(f"{self.path(name)}/{PUBLISHED}")
        versions = [status.getPath().getName() for status in files.listStatus(folder)]

        def parts(kind: str) -> DataFrame:
            base = f"{self.path(name)}/{kind}"
            return self.spark.read.format(self.fmt).option("basePath", base).load([f"{base}/_version={v}" for v in versions])

        rows, keys = parts("rows"), parts("keys")
        if len(versions) == 1:
            return rows.drop("_version")
        key = keys.columns[0]
        last = keys.groupBy(F.col(key).alias("_key")).agg(F.max("_version").alias("_last"))
        current = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_version") == F.col("_last"))
        return rows.join(last, current, "left_semi").drop("_version")

    def read(self, name: str) -> DataFrame:
        """The published version of a table."""
        files, replaced = self._files(f"{self.path(name)}/keys")
        if files.exists(replaced):
            return self._read_replaced(name)
        version = self._version(name)
        return self.spark.read.format(self.fmt).load(self.path(name) if version is None else f"{self.path(name)}/{version}")


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Let tables written inside be read and shuffled in small parts.

    Wide rows are sorted within a task, so few tasks would need much memory each.
    Adaptive execution merges parts that are too small; a session's higher number of parts and its own split size stay.
    """
    parts, split = "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "spark.sql.files.maxPartitionBytes"
    before = {name: spark.conf.get(name, None) for name in (parts, split)}
    shuffled = int(before[parts] or spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set(parts, str(max(shuffled, SHUFFLE_PARTS)))
    if before[split] is None:
        spark.conf.set(split, SPLIT_SIZE)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def default_store(spark: SparkSession) -> TableStore:
    """A store of its own for one run, in the shared work folder."""
    return TableStore(spark, fresh_dir(spark, "tables"))


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to a new folder of the shared work folder and read it back, so that several steps share one computation."""
    path = fresh_dir(df.sparkSession, purpose)
    with small_tasks(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    "emptyValue": '""',
}


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> int:
    """Write `df` as UTF-8 CSV with a header, text kept exactly; returns data rows written.

    Integers stay integers (a nullable long prints `7`, never `7.0`), nulls are
    empty fields and timestamps keep microseconds. Output is one part file per
    partition unless `single_file`, which is for small tables only.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return df.count()


def read_csv_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an export back with its schema; empty texts stay apart from nulls."""
    return spark.read.schema(schema).options(**CSV_OPTIONS | {"emptyValue": "", "nullValue": "\0"}).csv(path)
