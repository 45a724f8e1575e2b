"""Allow or block URLs by rules and a host list, looked up in a sorted array of digests.

The entries (a host, a site's name under every ending, or a host with the start
of a path) are stored once in a file: their 64-bit xxhash digests in order, then their texts. Spark hands the
file to every executor, where tasks map it into memory and so share one copy.
A batch of URLs is looked up with one binary search over all of its possible
entries, and a hit counts only if the stored text is equal.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import table

ALLOW, BLOCK, LISTED = 1, 2, 3
#: Host (with its subdomains) and start of the path -> what to do; the longest entry that fits wins.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Sites of adverts, betting, pills, spam and adult content under every ending, blocked where no rule fits.
BLOCKED_HOSTS = ["ads-track.*", "adult-x.*", "casino-win.*", "cheap-pills.*", "free-bets.*", "spam-farm.*"]
RESULT = "host string, path string, rule string, verdict string"
_folders: list[tempfile.TemporaryDirectory] = []


def write_digests(path: str, entries: Iterable[tuple[str, int]]) -> None:
    """Write the digest file: count, path lengths in use, digests, text ends, actions, texts."""
    rows = sorted((xxhash.xxh64_intdigest(t.encode()), t.encode(), action) for t, action in dict(entries).items())
    starts = sorted({len(t) - len(t.partition(b"/")[0]) for _, t, _ in rows})
    with open(path, "wb") as f:
        f.write(np.array([len(rows), len(starts), *starts], "<i8").tobytes())
        f.write(np.array([r[0] for r in rows], "<u8").tobytes())
        f.write(np.cumsum([len(r[1]) for r in rows], dtype="<i8").tobytes())
        f.write(np.array([r[2] for r in rows], np.uint8).tobytes())
        f.write(b"".join(r[1] for r in rows))


@lru_cache(maxsize=4)
def open_digests(path: str) -> tuple[list[int], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Path lengths, digests, text ends, actions and texts of a digest file, mapped into memory."""
    n, k = np.fromfile(path, "<i8", 2)
    lengths = np.fromfile(path, "<i8", k, offset=16).tolist()
    at = 16 + 8 * int(k)
    if not n:
        return lengths, np.empty(0, "<u8"), np.empty(0, "<i8"), np.empty(0, np.uint8), np.empty(0, np.uint8)
    digests = np.memmap(path, "<u8", "r", at, (n,))
    ends = np.memmap(path, "<i8", "r", at + 8 * n, (n,))
    actions = np.memmap(path, np.uint8, "r", at + 16 * n, (n,))
    return lengths, digests, ends, actions, np.memmap(path, np.uint8, "r", at + 17 * n)


def split_url(url: str | None) -> tuple[str, str]:
    """Host with A-Z in lower case, and path; both empty without `://`."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    return host.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"), re.split("[?#]", rest[len(host) :], maxsplit=1)[0]


def look_up(urls: Iterable[str | None], path: str) -> pd.DataFrame:
    """host, path, rule and verdict of each URL."""
    lengths, digests, ends, actions, texts = open_digests(path)
    parts = [split_url(u) for u in urls]
    keys, owners = [], []
    for i, (host, rest) in enumerate(parts):
        suffixes = [host] + [host[m.end() :] for m in re.finditer(r"\.", host)]
        possible = {s + rest[:n] for s in suffixes if s for n in lengths if n <= len(rest)}
        possible |= {f"{name}.*" for name in host.split(".")[:-1] if name}
        keys += [k.encode("utf-8", "surrogatepass") for k in possible]
        owners += [i] * len(possible)
    wanted = np.fromiter((xxhash.xxh64_intdigest(k) for k in keys), np.uint64, len(keys))
    places = np.searchsorted(digests, wanted)
    rule: list[bytes | None] = [None] * len(parts)
    listed = [False] * len(parts)
    verdict = ["allow"] * len(parts)
    for j in np.flatnonzero(digests[np.minimum(places, len(digests) - 1)] == wanted) if len(digests) else []:
        at, i = int(places[j]), owners[j]
        while at < len(digests) and digests[at] == wanted[j]:
            if texts[ends[at - 1] if at else 0 : ends[at]].tobytes() == keys[j]:
                if actions[at] == LISTED:
                    listed[i] = True
                elif rule[i] is None or len(keys[j]) > len(rule[i]):
                    rule[i], verdict[i] = keys[j], "allow" if actions[at] == ALLOW else "block"
            at += 1
    return pd.DataFrame(
        {
            "host": [p[0] for p in parts],
            "path": [p[1] for p in parts],
            "rule": [None if r is None else r.decode() for r in rule],
            "verdict": ["block" if r is None and on_list else v for r, v, on_list in zip(rule, verdict, listed)],
        }
    )


def url_verdict(spark: SparkSession, url: Column, rules: dict[str, str], blocked_hosts: Iterable[str] = ()) -> Column:
    """Struct (host, path, rule, verdict) of a URL column.

    A rule fits its host and all subdomains when the path starts with the
    rule's; the longest one wins. Without one, `rule` is null and the URL is
    blocked only if its host, or a domain above it, is in `blocked_hosts`, where
    `name.*` stands for the site `name` under every ending. Null
    and malformed URLs have an empty host and path and are allowed; a host that
    is both a rule and on the list counts as the rule.
    """
    entries = [(h, LISTED) for h in blocked_hosts] + [(r, ALLOW if v == "allow" else BLOCK) for r, v in rules.items()]
    folder = tempfile.TemporaryDirectory(prefix="url-digests-")
    _folders.append(folder)  # removed when Python ends: executors may ask for the file until then
    name = f"url-digests-{uuid.uuid4().hex}"
    write_digests(os.path.join(folder.name, name), entries)
    spark.sparkContext.addFile(os.path.join(folder.name, name))

    @F.pandas_udf(RESULT)
    def verdicts(urls: pd.Series) -> pd.DataFrame:
        return look_up(urls, SparkFiles.get(name))

    return verdicts(url)


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, rule and verdict of every page under `root`."""
    pages = table(spark, root, "pages").select("page_id", "url")
    return pages.select("page_id", url_verdict(spark, F.col("url"), RULES, BLOCKED_HOSTS).alias("v")).select("page_id", "v.*")
