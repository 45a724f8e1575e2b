"""Tables that change key by key, without rewriting what stays as it is.

A change writes the new rows of the keys that it touches, and the list of those
keys, as a new version; reading takes each key's rows from the last version that
touched it. A version may change several tables, and counts as a whole once its
marker file exists: a run that stops before leaves everything as it was.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources.tables import TableStore


@dataclass(frozen=True)
class KeyedTables:
    """Keyed tables under one folder; `keys` names the key column of each table."""

    spark: SparkSession
    root: str
    keys: dict[str, str]

    def new_version(self) -> str:
        return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def versions(self) -> list[str]:
        """Published versions, oldest first."""
        files, folder = TableStore(self.spark, self.root)._files(f"{self.root}/_versions")
        return sorted(s.getPath().getName() for s in files.listStatus(folder)) if files.exists(folder) else []

    def publish(self, version: str) -> None:
        files, marker = TableStore(self.spark, self.root)._files(f"{self.root}/_versions/{version}")
        files.create(marker).close()

    def replace(self, version: str, name: str, touched: DataFrame, rows: DataFrame) -> None:
        """As part of `version`, let `rows` be all rows of the keys in `touched`; a key without rows loses those it had.

        `touched` has the key column alone.
        """
        rows.write.parquet(f"{self.root}/{name}/rows/{version}")
        touched.distinct().write.parquet(f"{self.root}/{name}/keys/{version}")

    def read(self, name: str, also: str | None = None) -> DataFrame | None:
        """The rows of a table in its published state, and of the version `also`; None before the first version."""
        versions = [*self.versions(), *([also] if also else [])]
        if not versions:
            return None

        def parts(kind: str) -> DataFrame:
            df = self.spark.read.parquet(*[f"{self.root}/{name}/{kind}/{v}" for v in versions])
            return df.withColumn("_version", F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2))

        key = self.keys[name]
        last = parts("keys").groupBy(F.col(key).alias("_key")).agg(F.max("_version").alias("_last"))
        rows = parts("rows")
        return rows.join(last, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_version") == F.col("_last")), "left_semi").drop("_version")
