"""Helpers shared by the text operators: stored intermediates and expressions over words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.session import fresh_dir

SPACES = " \t\n\x0b\x0c\r"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table `name` under the folder `root`."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to a new folder of the shared work folder and read it back.

    The rows are computed once, whatever reads them later, and a lost executor
    costs a file read instead of the work behind it.
    """
    path = fresh_dir(df.sparkSession, purpose)
    folders = _folders.get()
    if folders is not None:
        folders.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_folders: ContextVar[list[str] | None] = ContextVar("folders", default=None)


@contextmanager
def noting_folders(folders: list[str]) -> Iterator[None]:
    """Add the folders that `stored` makes meanwhile to `folders`, for `remove_folders`."""
    token = _folders.set(folders)
    try:
        yield
    finally:
        _folders.reset(token)


def remove_folders(spark: SparkSession, folders: list[str]) -> None:
    """Delete folders that `stored` made and nothing reads any more, and empty the list."""
    for folder in folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
    folders.clear()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once, however often `body` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def spaced_words(text: Column) -> Column:
    """Words of a text between ASCII white space; null has none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def membership_marks(ids: DataFrame, most: int = 1 << 24) -> Broadcast:
    """A shared set of bits for `is_marked`, made from a column of 64-bit `ids`.

    It has at most `most` bits, which tasks gather in words of 64. With more ids
    than it can tell apart it marks more of the others too, but never misses one
    of its own.
    """
    size = min(most, max(1 << 12, 1 << (16 * max(1, ids.count()) - 1).bit_length()))
    slots = ids.select(F.pmod(F.col(ids.columns[0]), F.lit(size)).alias("slot"))
    words = slots.groupBy(F.expr("slot DIV 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, CAST(slot % 64 AS INT)))").alias("bits")).toArrow()
    marks = np.zeros(size // 64, np.uint64)
    marks[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return ids.sparkSession.sparkContext.broadcast(marks)


def is_marked(marks: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which of `ids` may be among those that `marks` were made from."""
    slots = ids % (64 * len(marks))
    return (marks[slots >> 6] >> (slots & 63).astype(np.uint64)) & np.uint64(1) == 1


def possibly_in(ids: DataFrame, column: Column) -> Column:
    """Whether `column` may be among the 64-bit `ids`: true for all of them and few others."""
    marks = membership_marks(ids)

    @F.pandas_udf("boolean")
    def marked(numbers: pd.Series) -> pd.Series:
        return pd.Series(is_marked(marks.value, numbers.to_numpy()))

    return marked(column)


def pack_numbers(numbers: np.ndarray) -> bytes:
    """32-bit numbers, compressed with their high and low bytes apart."""
    return pa.compress(np.ascontiguousarray(numbers, np.int32).view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def unpack_numbers(packed: pa.Buffer, n: int) -> np.ndarray:
    """The `n` numbers that `pack_numbers` packed."""
    planes = np.frombuffer(pa.decompress(packed, 4 * n, "zstd"), np.uint8).reshape(4, n)
    return np.ascontiguousarray(planes.T).view(np.int32).reshape(n)
