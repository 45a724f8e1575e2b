"""Built-in Spark expressions for the recurring field rules.

All helpers return `Column`s, so they run inside whole-stage code generation
and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path: ColumnLike) -> Column:
    """Last segment of a slash-separated path (`a/b/3800013.json` -> `3800013.json`).

    `substring_index` avoids a regular expression over the whole path, which
    would be retried from every position of every row.
    """
    return F.substring_index(_col(path), "/", -1)


def file_match_id(path: ColumnLike) -> Column:
    """Match id encoded in a per-match file name: the digits just before a final `.json`.

    A name without such digits (`notes.json`, `_SUCCESS`) gives null, and so does
    a number too large for a long.
    """
    digits = F.regexp_extract(base_name(path), r"(\d+)\.json$", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def batch_of(path: ColumnLike) -> Column:
    """Landing batch of a landed file: the second segment of `landing/<batch>/<feed>/<file>`."""
    return F.get(F.split(_col(path), "/"), 1)


def element(arr: ColumnLike, i: int) -> Column:
    """Element `i` (0-based) of an array; null when the array is null or too short."""
    return F.get(_col(arr), i)


def name_of(struct: ColumnLike) -> Column:
    """The `name` field of a `{name}` label struct; null when the struct is null."""
    return _col(struct).getField("name")


def iso_date(text: ColumnLike) -> Column:
    """Date from strict `yyyy-MM-dd` text; null for empty, malformed or impossible dates."""
    t = _col(text)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def clock_seconds(text: ColumnLike) -> Column:
    """Seconds from an `mm:ss` match clock (minutes may exceed 59); null if unreadable."""
    parts = F.split(_col(text), ":")
    minutes = F.get(parts, 0).try_cast("bigint")
    seconds = F.get(parts, 1).try_cast("bigint")
    return F.when(F.size(parts) == 2, minutes * 60 + seconds)


def safe_ratio(num: ColumnLike, den: ColumnLike) -> Column:
    """`num / den` as a double, null when the divisor is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
