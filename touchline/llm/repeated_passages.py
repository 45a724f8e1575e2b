"""Remove passages of 200 bytes or more that occur more than once in a corpus.

A suffix array of every byte would be many times the size of the texts. This
one holds suffixes at anchors only: in each window of 200 bytes the 32-byte
string with the least hash. Equal windows have their anchor at the same place,
so a repeated window always lies around two anchors with equal strings.

Most anchors are settled by a hash of all the text that their windows can
cover: if it occurs twice, all of it is repeated. Around the others the text is
compared. Tasks sort the suffixes that start at anchors and exchange them as
front-coded runs; each receiver merges its runs with a loser tree that never
compares known prefixes again. The prefixes shared by neighbours, of the
suffixes and of the reversed texts before the anchors, then tell which windows
are equal.

Strings with very many anchors, as in a license line, would fill one task. Their
windows are found by counting hashes instead, which every task does for its own
texts first: of the 188 bytes that 13 neighbouring windows share, of the 212
bytes that they cover, and only where these differ of each window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import is_marked, membership_marks, stored, table
from touchline.llm.suffix_runs import common_prefix, merge_runs, prefix_classes, read_run, write_run
from touchline.llm.word_hashes import mix

WINDOW = 200
ANCHOR = 32
#: Furthest that a window can begin before its anchor.
BEFORE = WINDOW - ANCHOR
#: Parts of the suffix array for each shuffle partition; a task holds one part at a time.
PARTS_PER_PARTITION = 4
#: Most bytes of text for each part, so that tasks don't grow with the corpus.
PART_BYTES = 1 << 26
#: Anchors with one string from which on windows are counted instead of compared in one task.
COMMON = 1 << 12
#: Neighbouring windows counted together.
TOGETHER = 13
_BLOCK = 1 << 18
#: Bytes of text whose anchors a task holds before it passes them on.
_HELD = 1 << 22
#: Rows that a task gathers before it passes them on, about.
_ROWS = 1 << 14
_RUN = "part int, owner array<long>, at array<int>, shared binary, lengths binary, tails binary, before binary, before_lengths binary"


def _anchors_of_block(data: bytes) -> np.ndarray:
    """Places of the least 32-byte strings of all windows of a block, the first of equal ones."""
    h = mix(np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1))
    for step in (1, 2, 4, 8, 16):
        h = (h[:-step] * np.uint64(0x9E3779B97F4A7C15)) ^ (h[step:] + (h[:-step] >> np.uint64(29)))
    least = (mix(h) & ~np.uint64(0xFFFFFF)) | np.arange(len(h), dtype=np.uint64)
    for step in (1, 2, 4, 8, 16, 32, 64, BEFORE - 127):
        least = np.minimum(least[:-step], least[step:])
    places = (least & np.uint64(0xFFFFFF)).astype(np.int64)
    return places[np.flatnonzero(np.diff(places, prepend=-1))]


def anchors(data: bytes) -> np.ndarray:
    """Places of the anchors of all windows of a text; none if it is shorter than a window."""
    found = [_anchors_of_block(data[b : b + _BLOCK + WINDOW - 1]) + b for b in range(0, max(0, len(data) - WINDOW + 1), _BLOCK)]
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.int64)


def text_id(data: bytes) -> int:
    """A signed 64-bit number for a text, from its SHA-256."""
    return int.from_bytes(hashlib.sha256(data).digest()[:8], "big", signed=True)


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _distinct(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, Iterator[tuple[int, int, bytes]]]]:
    """Each batch with (row, id, bytes) of the texts that the task meets for the first time, one at a time."""
    seen: set[int] = set()

    def new(batch: pd.DataFrame) -> Iterator[tuple[int, int, bytes]]:
        for i, text in enumerate(batch["text"]):
            data = _bytes(text)
            identity = text_id(data)
            if len(data) >= WINDOW and identity not in seen:
                seen.add(identity)
                yield i, identity, data

    for batch in batches:
        yield batch, new(batch)


def _texts_of(texts: DataFrame, owners: DataFrame) -> DataFrame:
    """(owner, text) of the distinct texts that may be among `owners`; the join with them settles it."""
    marks = membership_marks(owners.select("owner"))

    def marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch, new in _distinct(batches):
            found = np.array([(identity, i) for i, identity, _ in new], np.int64).reshape(-1, 2)
            found = found[is_marked(marks.value, found[:, 0])]
            yield pd.DataFrame({"owner": found[:, 0], "text": batch["text"].to_numpy()[found[:, 1]]})

    return texts.mapInPandas(marked, "owner long, text string")


def _anchor_blocks(parts: int):
    def cut(owners: list[np.ndarray], places: list[np.ndarray], keys: list[np.ndarray], around: list[np.ndarray]) -> pd.DataFrame:
        columns = [np.concatenate(x) for x in (keys, around, owners, places)]
        part = (columns[0] % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        filled, first = np.unique(part[order], return_index=True)
        rows = [(p, *(x[at].tobytes() for x in columns)) for p, at in zip(filled.tolist(), np.split(order, first[1:]))]
        return pd.DataFrame(rows, columns=["part", "keys", "around", "owners", "places"])

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, new in _distinct(batches):
            held, found = 0, ([], [], [], [])
            for _, identity, data in new:
                at = anchors(data)
                # Texts that end within a window's reach are told apart from longer ones by their lengths.
                key = (xxhash.xxh3_64_intdigest(data[p : p + ANCHOR]) for p in at.tolist())
                around = (xxhash.xxh3_64_intdigest(data[max(0, p - BEFORE) : p + WINDOW], min(p, BEFORE)) for p in at.tolist())
                columns = np.full(len(at), identity, np.int64), at.astype(np.uint32), np.fromiter(key, np.uint64, len(at)), np.fromiter(around, np.uint64, len(at))
                for column, values in zip(found, columns):
                    column.append(values)
                held += len(data)
                if held >= _HELD:
                    yield cut(*found)
                    held, found = 0, ([], [], [], [])
            if held:
                yield cut(*found)

    return blocks


def _repeated_anchors(group: pd.DataFrame) -> pd.DataFrame:
    """Anchors whose string occurs elsewhere: settled as repeated all around, and to be compared."""
    key, around, owner, place = (
        np.frombuffer(b"".join(group[c]), kind) for c, kind in (("keys", np.uint64), ("around", np.uint64), ("owners", np.int64), ("places", np.uint32))
    )
    order = np.lexsort((place, owner, around, key))
    key, around, owner, place = key[order], around[order], owner[order], place[order]
    new = np.ones(len(key), bool)  # copies of a text that several tasks have read count once
    new[1:] = (key[1:] != key[:-1]) | (owner[1:] != owner[:-1]) | (place[1:] != place[:-1])
    key, around, owner, place = key[new], around[new], owner[new], place[new]
    starts = np.ones(len(key), bool)
    starts[1:] = key[1:] != key[:-1]
    kinds = starts.copy()
    kinds[1:] |= around[1:] != around[:-1]
    kind = np.cumsum(kinds) - 1
    settled = np.bincount(kind, minlength=1)[kind] > 1
    in_key = np.cumsum(starts) - 1
    compared = kinds & (np.bincount(in_key[kinds], minlength=1)[in_key] > 1)  # one anchor for each surrounding text
    kept = settled | compared
    return pd.DataFrame({"owner": owner[kept], "at": place[kept].astype(np.int32), "settled": settled[kept], "compared": compared[kept]})


def _anchors_of(row) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys, surroundings, owners and places of a row of anchors."""
    return tuple(np.frombuffer(x, kind) for x, kind in ((row.keys, np.int64), (row.around, np.int64), (row.owners, np.int64), (row.places, np.uint32)))


def _common_keys(blocks: DataFrame, common: int) -> np.ndarray:
    """Keys of the strings with about `common` anchors or more, judged by a sample of the anchors."""
    every = max(1, common // 256)

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                key, _, owner, place = _anchors_of(row)
                yield pd.DataFrame({"key": key[(owner + place) % every == 0]})

    counts = blocks.mapInPandas(sample, "key long").groupBy("key").count()
    return counts.where(F.col("count") * every >= common).select("key").toArrow()["key"].to_numpy()


def _split_common(blocks: DataFrame, keys: np.ndarray) -> tuple[DataFrame, DataFrame]:
    """The blocks without anchors that have one of `keys`, and a row for each of these."""
    shared = blocks.sparkSession.sparkContext.broadcast(keys)

    def others(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row in batch.itertuples():
                columns = _anchors_of(row)
                kept = ~np.isin(columns[0], shared.value)
                if kept.any():
                    rows.append((row.part, *(x[kept].tobytes() for x in columns)))
            yield pd.DataFrame(rows, columns=list(batch.columns))

    def common(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                columns = _anchors_of(row)
                found = np.isin(columns[0], shared.value)
                yield pd.DataFrame({n: x[found].astype(np.int64) for n, x in zip(("key", "around", "owner", "at"), columns)})

    return blocks.mapInPandas(others, blocks.schema), blocks.mapInPandas(common, "key long, around long, owner long, at long")


def _repeated_pieces(texts: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """(owner, begin, first) of the pieces of `length` bytes at `places` that also stand at another of these.

    `first` is true for one of each set of equal pieces. Places outside the text are left out.
    """

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch, new in _distinct(batches):
            rows = []
            for i, identity, data in new:
                for b in batch["begins"].iat[i].tolist():
                    if 0 <= b <= len(data) - length:
                        rows.append((identity, b, xxhash.xxh3_128_digest(data[b : b + length])))
                if len(rows) >= _ROWS:
                    yield pd.DataFrame(rows, columns=["owner", "begin", "hash"])
                    rows = []
            yield pd.DataFrame(rows, columns=["owner", "begin", "hash"])

    wanted = stored(places.groupBy("owner").agg(F.collect_set("begin").alias("begins")), "places")
    pieces = _texts_of(texts, wanted).join(wanted, "owner").select("text", "begins").mapInPandas(hashes, "owner long, begin long, hash binary")
    pieces, place = stored(pieces, "pieces"), F.struct("owner", "begin")
    equal = pieces.groupBy("hash").agg(F.min(place).alias("least"), F.max(place).alias("most")).where("least <> most")
    return stored(pieces.join(equal, "hash").select("owner", "begin", (place == F.col("least")).alias("first")).distinct(), "pieces")


def _common_spans(texts: DataFrame, anchors: DataFrame) -> DataFrame:
    """(owner, begin, end) of the repeated text around anchors with common strings."""
    anchors, place = stored(anchors, "anchors"), F.struct("owner", "at")
    around = stored(anchors.groupBy("key", "around").agg(F.min(place).alias("least"), F.max(place).alias("most")), "anchors")
    settled = anchors.join(around.where("least <> most"), ["key", "around"])

    steps = F.explode(F.sequence(F.lit(0), F.lit(BEFORE), F.lit(TOGETHER))).alias("step")
    inner = around.select("least.*", steps).select("owner", (F.col("at") - F.col("step")).alias("begin"))
    inner = _repeated_pieces(texts, inner, WINDOW - TOGETHER + 1).select("owner", (F.col("begin") - TOGETHER + 1).alias("begin"))
    covered = _repeated_pieces(texts, inner, WINDOW + TOGETHER - 1)
    # One of each set of equal covered texts stays, as others may share some of its windows.
    windows = inner.join(covered.where("NOT first"), ["owner", "begin"], "left_anti")
    windows = windows.select("owner", F.explode(F.sequence("begin", F.col("begin") + TOGETHER - 1)).alias("begin"))
    return (
        settled.select("owner", (F.col("at") - BEFORE).alias("begin"), (F.col("at") + WINDOW).alias("end"))
        .union(covered.select("owner", "begin", F.col("begin") + WINDOW + TOGETHER - 1))
        .union(_repeated_pieces(texts, windows, WINDOW).select("owner", "begin", F.col("begin") + WINDOW))
    )


def _runs(parts: int):
    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch, new in _distinct(batches):
            by_part: dict[int, list[tuple[bytes, bytes, int, int]]] = {}
            for i, identity, data in new:
                for p in batch["compared"].iat[i]:
                    part = xxhash.xxh3_64_intdigest(data[p : p + ANCHOR]) % parts
                    by_part.setdefault(part, []).append((data[p : p + WINDOW], data[max(0, p - BEFORE) : p][::-1], identity, p))
            rows = []
            for part, found in by_part.items():
                found.sort()
                suffixes, before, owners, places = zip(*found)
                rows.append((part, list(owners), list(places), *write_run(list(suffixes)), b"".join(before), bytes(map(len, before))))
            yield pd.DataFrame(rows, columns=["part", "owner", "at", "shared", "lengths", "tails", "before", "before_lengths"])

    return runs


def _equal_windows(group: pd.DataFrame) -> pd.DataFrame:
    """(owner, begin, end) of the repeated text around each anchor of one part."""
    befores = []
    for row in group.itertuples():
        ends = np.cumsum(np.frombuffer(row.before_lengths, np.uint8), dtype=np.int64).tolist()
        befores.append([row.before[b:e] for b, e in zip([0, *ends[:-1]], ends)])
    taken = [0] * len(group)
    owner, place, shared, before = [], [], [], []
    owners, places = list(group["owner"]), list(group["at"])
    for run, n, _ in merge_runs([read_run(r.shared, r.lengths, r.tails) for r in group.itertuples()]):
        i = taken[run]
        taken[run] += 1
        owner.append(owners[run][i])
        place.append(places[run][i])
        shared.append(n)
        before.append(befores[run][i])
    shared, n = np.array(shared), len(owner)
    order = np.array(sorted(range(n), key=before.__getitem__))
    shared_before = np.array([0] + [common_prefix(before[a], before[b]) for a, b in zip(order[:-1], order[1:])])
    least, most = np.full(n, WINDOW), np.full(n, -1)
    left = np.empty(n, np.int64)
    for back in range(BEFORE + 1):  # windows that begin `back` bytes before the anchor
        left[order] = prefix_classes(shared_before, back) if back else 0
        both = left * (n + 1) + prefix_classes(shared, WINDOW - back)
        by_class = np.argsort(both, kind="stable")
        same = both[by_class[1:]] == both[by_class[:-1]]
        found = np.union1d(by_class[1:][same], by_class[:-1][same])
        least[found] = np.minimum(least[found], back)
        most[found] = back
    found = most >= 0
    owner, place = np.array(owner, np.int64)[found], np.array(place, np.int64)[found]
    return pd.DataFrame({"owner": owner, "begin": place - most[found], "end": place - least[found] + WINDOW})


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts without their repeated spans."""
    for batch, new in _distinct(batches):
        rows = []
        for i, identity, data in new:
            spans: list[list[int]] = []
            for begin, end in sorted(zip(batch["begins"].iat[i], batch["ends"].iat[i])):
                begin, end = max(0, begin), min(end, len(data))
                if spans and begin <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], end)
                else:
                    spans.append([begin, end])
            kept = b"".join(data[a:b] for a, b in zip([0, *(e for _, e in spans)], [*(b for b, _ in spans), len(data)]))
            rows.append((identity, len(data) - len(kept), len(spans), kept))
        yield pd.DataFrame(rows, columns=["owner", "n_removed", "n_spans", "kept"])


def remove_repeated_passages(docs: DataFrame, keep: list[str], with_text: bool = True, common: int = COMMON) -> DataFrame:
    """The columns `keep` of `docs`, and a struct column `repeats`.

    `docs` needs a string column `text`. `repeats` holds n_bytes (of the text in
    UTF-8), n_removed, n_spans, kept_sha256 and, with `with_text`, kept: the
    remaining bytes. Every byte inside a 200-byte string that also begins
    anywhere else is removed, all copies alike, so texts of 200 bytes or more
    that occur twice are removed whole. Null and empty texts stay empty; matches
    never cross texts. Strings with about `common` anchors or more are counted
    instead of compared; this changes the work, not the result.
    """
    spark = docs.sparkSession

    @F.pandas_udf("owner long, n_bytes long, sha256 string")
    def identify(texts: pd.Series) -> pd.DataFrame:
        data = [_bytes(t) for t in texts]
        return pd.DataFrame({"owner": [text_id(d) for d in data], "n_bytes": [len(d) for d in data], "sha256": [hashlib.sha256(d).hexdigest() for d in data]})

    texts = docs.select("text")
    extra = ["text"] if with_text else []
    named = stored(docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"), *extra, identify("text").alias("own")).select("doc", *extra, "own.*"), "texts")

    n_bytes = named.agg(F.sum("n_bytes")).first()[0] or 0
    parts = max(PARTS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_bytes // PART_BYTES))
    blocks = stored(texts.mapInPandas(_anchor_blocks(parts), "part int, keys binary, around binary, owners binary, places binary"), "anchors")
    keys, common_spans = _common_keys(blocks, common), None
    if len(keys):
        blocks, common_anchors = _split_common(blocks, keys)
        common_spans = _common_spans(texts, common_anchors)
    found = stored(blocks.groupBy("part").applyInPandas(_repeated_anchors, "owner long, at int, settled boolean, compared boolean"), "anchors")

    compared = stored(found.where("compared").groupBy("owner").agg(F.collect_list("at").alias("compared")), "anchors")
    to_compare = _texts_of(texts, compared).join(compared, "owner")
    runs = to_compare.select("text", "compared").mapInPandas(_runs(parts), _RUN)
    equal = runs.groupBy("part").applyInPandas(_equal_windows, "owner long, begin long, end long")
    settled = found.where("settled").select("owner", (F.col("at").cast("long") - BEFORE).alias("begin"), (F.col("at").cast("long") + WINDOW).alias("end"))
    equal = equal if common_spans is None else equal.union(common_spans)
    spans = stored(equal.union(settled).groupBy("owner").agg(F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends")), "spans")

    to_cut = _texts_of(texts, spans).join(spans, "owner")
    cut = to_cut.select("text", "begins", "ends").mapInPandas(_cut, "owner long, n_removed long, n_spans long, kept binary")
    cut = cut.withColumn("kept_sha256", F.sha2("kept", 256))
    cut = (cut if with_text else cut.drop("kept")).dropDuplicates(["owner"])
    copied = named.where(F.col("n_bytes") >= WINDOW).groupBy("owner").agg((F.count("*") > 1).alias("copied"))
    results = named.join(copied.join(cut, "owner", "left"), "owner", "left")
    whole = F.coalesce("copied", F.lit(False))
    fields = [
        F.col("n_bytes"),
        F.when(whole, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(whole, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(whole, F.sha2(F.lit(bytearray()), 256)).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256"),
    ]
    if with_text:
        fields.append(F.when(whole, F.lit(bytearray())).otherwise(F.coalesce("kept", F.coalesce("text", F.lit("")).cast("binary"))).alias("kept"))
    return results.select("doc.*", F.struct(*fields).alias("repeats"))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document under `root` without passages that occur more than once."""
    return remove_repeated_passages(table(spark, root, "documents"), ["doc_id"], with_text=False).select("doc_id", "repeats.*")
