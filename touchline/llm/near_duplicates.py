"""Groups of near-duplicate texts by an exact similarity join of their shingle sets.

Two texts are linked when the Jaccard similarity of their sets of five-word
shingles is 0.75 or more. Comparing all pairs is avoided by signatures: the
range of shingle hashes is cut into more parts than two similar sets can differ
in, so that at least one part holds exactly the same shingles in both. Texts
that share the content of a part are candidates, and every candidate pair is
checked on its whole sets before it counts.

The number of parts depends on the size of a set. A set takes part in the
partition of each size band that a similar set could lie in, so that similar
sets always meet in one. Of its filled parts a set only needs one more than it
can differ in from a similar one; those with most shingles are taken, as they
are shared least by chance.

Equal sets are treated as one, so groups of copies cost no comparisons. In a
large bucket members are first compared with one of them; pairs that this
leaves in different groups are then compared all the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType

from touchline.llm.common import possibly_in, stored, table
from touchline.llm.components import components
from touchline.llm.word_hashes import mix, shingles, word_hashes

SHINGLE_WORDS = 5
#: Links need 4 * |A and B| >= 3 * |A or B|, which is 7 * |A xor B| <= |A| + |B|.
#: Members up to which all pairs of a bucket are compared at once.
SMALL_BUCKET = 12
#: Members of a large bucket that one task compares with each other.
BLOCK = 2048
SKETCH_BITS = 512
#: Signatures that one task groups, about.
SIGNATURES_PER_TASK = 1_500_000
_ONE = np.uint64(1)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the shingles of a text."""
    return np.unique(shingles(word_hashes(text), SHINGLE_WORDS))


def set_id(members: np.ndarray) -> int:
    """One number for a set, equal for equal sets; signed, as Spark's longs are."""
    return int(mix(members ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).astype(np.int64))


def parity_sketch(members: np.ndarray) -> bytes:
    """Bits that tell for each of as many classes of shingles whether the set has an odd number of them.

    Two sets differ in at least as many shingles as their sketches do in bits.
    There are four to eight bits for each shingle, in a power of two, so that few
    differences share a bit: sets that differ by 7% more than links allow are told
    apart.
    """
    bits = max(SKETCH_BITS, 4 << len(members).bit_length())
    odd = np.bincount((mix(members) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def coarse_sketch(sketch: bytes) -> bytes:
    """A parity sketch with a quarter of the bits, for sets that are compared in many buckets."""
    return _folded([sketch], max(SKETCH_BITS // 8, len(sketch) // 4)).tobytes()


def signatures(members: np.ndarray) -> np.ndarray:
    """Signatures of a set, at least one of which any similar set shares."""
    n = len(members)
    if n < 3:  # similar sets of this size are equal
        return np.empty(0, np.uint64)
    found = []
    differ = n // 3
    spread = mix(members)
    for band in range((3 * n // 4).bit_length(), (-(-4 * n // 3)).bit_length() + 1):
        parts = np.uint64((1 << band) * 2 // 5 + 2)  # more than a third of the largest set of the band
        part = ((members >> np.uint64(32)) * parts) >> np.uint64(32)
        first = np.flatnonzero(np.diff(part, prepend=parts))
        size = np.diff(first, append=n)
        content = mix(np.add.reduceat(spread, first) + np.uint64(band))
        if len(first) > differ:
            rank = (np.minimum(size, 15).astype(np.uint64) << np.uint64(60)) | (content >> np.uint64(4))
            content = content[np.argpartition(rank, len(rank) - differ - 1)[-differ - 1 :]]
        else:  # the parts that agree may all be empty
            empty = np.setdiff1d(np.arange(int(parts), dtype=np.uint64), part[first])
            content = np.append(content, mix(empty * np.uint64(64) + np.uint64(band)))
        found.append(content)
    return np.concatenate(found)


def _described(docs: DataFrame) -> DataFrame:
    @F.pandas_udf("n long, id long, sketch binary")
    def describe(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:  # one set at a time, as all sets of a batch would take more memory than its texts
            members = shingle_set(text)
            rows.append((len(members), set_id(members), parity_sketch(members)) if len(members) else (0, None, None))
        n, ids, sketches = zip(*rows) if rows else ((), (), ())
        return pd.DataFrame({"n": n, "id": pd.array(ids, "Int64"), "sketch": sketches})

    return docs.withColumn("set", describe("text"))


def _signature_blocks(parts: int):
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            ids, owners, found = [], [], []
            for text, identity in zip(batch["text"], batch["id"]):
                if identity not in seen:
                    seen.add(identity)
                    own = signatures(shingle_set(text))
                    owners.append(np.full(len(own), len(ids), np.uint16 if len(batch) < 65536 else np.uint32))
                    ids.append(identity)
                    found.append(own)
            if not ids:
                continue
            signature, owner, ids = np.concatenate(found), np.concatenate(owners), np.array(ids, np.int64)
            part = (((signature >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            ends = np.cumsum(np.bincount(part, minlength=parts))
            rows = []
            for p, (begin, end) in enumerate(zip(np.append(0, ends[:-1]), ends)):
                if end > begin:
                    at = order[begin:end]
                    used, own = np.unique(owner[at], return_inverse=True)
                    rows.append((p, signature[at].astype(np.uint32).tobytes(), own.astype(owner.dtype).tobytes(), ids[used].tobytes()))
            yield pd.DataFrame(rows, columns=["part", "signatures", "owners", "ids"])

    return blocks


#: What is found in one part of the signatures: pairs to compare, and in one more row its large buckets.
_FOUND = {"part": "int", "a": "long", "b": "long", "sizes": "binary", "members": "binary", "ids": "array<long>"}


def _bucket_links(group: pd.DataFrame) -> pd.DataFrame:
    """Pairs to compare and large buckets of one part of all signatures, as in `_FOUND`."""
    keys, sets = [], []
    for block in group.itertuples():
        key = np.frombuffer(block.signatures, np.uint32)
        ids = np.frombuffer(block.ids, np.int64)
        own = np.frombuffer(block.owners, np.uint16 if len(block.owners) == 2 * len(key) else np.uint32)
        keys.append(key)
        sets.append(ids[own])
    key, member = np.concatenate(keys), np.concatenate(sets)
    order = np.lexsort((member, key))
    key, member = key[order], member[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (member[1:] != member[:-1])
    key, member = key[new], member[new]
    first = np.flatnonzero(np.diff(key.astype(np.int64), prepend=-1))
    size = np.diff(first, append=len(key))
    shared = np.repeat(size > 1, size)
    member, size = member[shared], size[size > 1]
    first = np.cumsum(size) - size
    place = np.arange(len(member)) - np.repeat(first, size)
    width = np.repeat(size, size)
    pairs = []
    for step in range(1, SMALL_BUCKET):
        at = np.flatnonzero((width <= SMALL_BUCKET) & (place + step < width))
        pairs.append(np.stack([member[at], member[at + step]], 1))
    large = np.flatnonzero((width > SMALL_BUCKET) & (place > 0))
    pairs.append(np.stack([member[large - place[large]], member[large]], 1))
    pairs = np.unique(np.concatenate(pairs), axis=0)
    kept = np.repeat(size > SMALL_BUCKET, size)
    ids, own = np.unique(member[kept], return_inverse=True)
    large_sizes = size[size > SMALL_BUCKET].astype(np.uint32).tobytes()
    return pd.concat([
        pd.DataFrame({"part": group["part"].iat[0], "a": pairs[:, 0], "b": pairs[:, 1], "sizes": None, "members": None, "ids": None}),
        pd.DataFrame([(group["part"].iat[0], 0, 0, large_sizes, own.astype(np.uint32).tobytes(), ids.tolist())][: len(ids)], columns=list(_FOUND)),
    ])


def _mixed_buckets(buckets: pd.DataFrame, grouped: pd.DataFrame) -> pd.DataFrame:
    """Members of those large buckets of one part that are in more than one group.

    A bucket is named by its least member. Texts that share a passage meet in many
    buckets, most of which have the same least member and so count as one.
    """
    if not len(buckets) or not len(grouped):
        return pd.DataFrame({"bucket": [], "id": []}, dtype="int64")
    row = buckets.iloc[0]
    grouped = grouped.sort_values("place")
    sizes = np.frombuffer(row["sizes"], np.uint32).astype(np.int64)
    own = np.frombuffer(row["members"], np.uint32)
    component, ids = grouped["component"].to_numpy()[own], grouped["id"].to_numpy()[own]
    first = np.cumsum(sizes) - sizes
    kept = np.repeat(np.minimum.reduceat(component, first) != np.maximum.reduceat(component, first), sizes)
    bucket = np.repeat(np.minimum.reduceat(ids, first), sizes)
    return pd.DataFrame({"bucket": bucket[kept], "id": ids[kept]}).drop_duplicates()


def _folded(sketches: list[bytes], least: int | None = None) -> np.ndarray:
    """Sketches as rows of 64-bit numbers, all of `least` bytes or as short as the shortest: halves laid over each other keep their parity."""
    least = least or min(map(len, sketches))
    rows = np.empty((len(sketches), least // 8), np.uint64)
    for i, s in enumerate(sketches):
        rows[i] = np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, least // 8))
    return rows


def _by_width(sketches: pd.Series, width: np.ndarray, begin: int, end: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Every set of a bucket with those that it can be similar to, whose sketches are as wide, half or twice as wide.

    Yields the lesser width, the set's place among these sets, their sketches in that width and their rows.
    """
    for least in np.unique(width[begin:end]):
        rows = begin + np.flatnonzero((width[begin:end] == least) | (width[begin:end] == 2 * least))
        sketch = _folded(sketches.iloc[rows].tolist(), least)
        for i in range(1, len(rows)):
            yield least, i, sketch, rows


def _may_link(n_a: np.ndarray, n_b: np.ndarray, differ: np.ndarray) -> np.ndarray:
    """Pairs whose sizes and number of different bits in their sketches do not rule out a link."""
    return 7 * np.maximum(differ, np.abs(n_a - n_b)) <= n_a + n_b


@F.pandas_udf(BooleanType())
def _possible(n_a: pd.Series, n_b: pd.Series, sketch_a: pd.Series, sketch_b: pd.Series) -> pd.Series:
    def possible(a: int, b: int, *sketches: bytes) -> bool:
        if 4 * min(a, b) < 3 * max(a, b):
            return False
        one, other = _folded(sketches)
        return bool(_may_link(a, b, np.bitwise_count(one ^ other).sum(dtype=np.int64)))

    return pd.Series([possible(*pair) for pair in zip(n_a, n_b, sketch_a, sketch_b)], dtype=bool)


@F.pandas_udf(BinaryType())
def _coarse(sketches: pd.Series) -> pd.Series:
    return sketches.map(coarse_sketch)


@F.pandas_udf(BooleanType())
def _linked(text_a: pd.Series, text_b: pd.Series) -> pd.Series:
    def linked(a: np.ndarray, b: np.ndarray) -> bool:
        common = len(np.intersect1d(a, b, assume_unique=True))
        return 4 * common >= 3 * (len(a) + len(b) - common)

    return pd.Series([linked(shingle_set(a), shingle_set(b)) for a, b in zip(text_a, text_b)], dtype=bool)


def _checked(pairs: DataFrame, sets: DataFrame, described: DataFrame) -> DataFrame:
    """The `pairs` (a, b) that are linked, compared on their whole texts."""
    rows = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().join(sets.select("id", "row"), "id"), "wanted")
    texts = stored(described.select("row", "text").where(possibly_in(rows.select("row"), F.col("row"))).join(rows, "row").select("id", "text"), "texts")
    with_a = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    with_both = with_a.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return stored(with_both.where(_linked("text_a", "text_b")).select("a", "b"), "links")


def _with_links(groups: DataFrame, links: DataFrame) -> DataFrame:
    """`groups` as they are with more `links` (a, b)."""
    if links.isEmpty():
        return groups
    return components(links.select("a", "b").union(groups.select("node", "component")))


def _between_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The `pairs` whose ends are in different groups, with these as group_a and group_b."""
    for side in "ab":
        group = groups.select(F.col("node").alias(side), F.col("component").alias(f"group_{side}"))
        pairs = pairs.join(group, side, "left").withColumn(f"group_{side}", F.coalesce(f"group_{side}", side))
    return pairs.where("group_a <> group_b")


def _large_buckets(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """(bucket, id) of the members of large buckets that are in more than one group so far."""
    own_group = groups.select(F.col("node").alias("id"), "component")
    places = buckets.select(F.col("part").alias("of"), F.posexplode("ids").alias("place", "id")).join(own_group, "id", "left")
    places = places.withColumn("component", F.coalesce("component", "id"))
    narrow = buckets.select("part", "sizes", "members")
    mixed = narrow.groupBy("part").cogroup(places.groupBy("of")).applyInPandas(_mixed_buckets, "bucket long, id long")
    return stored(mixed.distinct(), "mixed-buckets")


def _left_apart(members: DataFrame, groups: DataFrame, sets: DataFrame, parts: int, every_pair: bool) -> DataFrame:
    """Possible links between `members` (bucket, id) of one bucket that are in different groups so far.

    All of them, or only as many as would join all groups that meet in a task.
    """
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    mixed = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1").select("bucket", blocks.alias("blocks"))
    spread = (
        members.join(mixed, "bucket")
        .join(groups.select(F.col("node").alias("id"), "component"), "id", "left")
        .join(sets.select("id", "n", _coarse("sketch").alias("sketch")), "id")
        .withColumns({"component": F.coalesce("component", "id"), "own": F.pmod(F.xxhash64("id"), "blocks").cast("int")})
        .select("bucket", "id", "component", "n", "sketch", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .withColumns({"x": F.least("own", "other"), "y": F.greatest("own", "other"), "part": F.pmod(F.xxhash64("bucket"), F.lit(parts))})
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("bucket")
        within = group["x"].iat[0] == group["y"].iat[0]
        ids, own, n = (group[c].to_numpy() for c in ("id", "own", "n"))
        part = np.unique(group["component"].to_numpy(), return_inverse=True)[1]
        first = np.unique(group["bucket"].to_numpy(), return_index=True)[1]
        width = group["sketch"].str.len().to_numpy()
        pairs = []
        for begin, end in zip(first, [*first[1:], len(group)]):
            for least, i, sketch, rows in _by_width(group["sketch"], width, begin, end):
                at = rows[:i]
                i, own_sketch = rows[i], sketch[i]
                near = (part[at] != part[i]) & (np.minimum(width[at], width[i]) == least) & (within | (own[at] != own[i]))
                near = np.flatnonzero(near & (4 * np.minimum(n[i], n[at]) >= 3 * np.maximum(n[i], n[at])))
                at = at[near]
                differ = np.bitwise_count(own_sketch ^ sketch[near]).sum(-1, dtype=np.int64)
                possible = _may_link(n[i], n[at], differ)
                at, differ = at[possible], differ[possible]
                if not every_pair and len(at):  # the nearest of each group, which then counts as joined
                    at = at[np.argsort(differ, kind="stable")]
                    at = at[np.unique(part[at], return_index=True)[1]]
                    part[np.isin(part, part[at])] = part[i]
                pairs.append(np.stack([np.minimum(ids[i], ids[at]), np.maximum(ids[i], ids[at])], 1))
        return pd.DataFrame(np.concatenate([np.empty((0, 2), np.int64), *pairs]), columns=["a", "b"])

    return spread.groupBy("part", "x", "y").applyInPandas(compare, "a long, b long").distinct()


def linked_sets(described: DataFrame) -> DataFrame:
    """(node, component) of the shingle sets that are linked to another one; columns text, row and set (see `_described`)."""
    spark = described.sparkSession
    texts = described.where("set.n >= 3").select("text", F.col("set.id").alias("id"))
    sets = stored(described.where("set.n >= 3").groupBy("set.id").agg(F.min(F.struct("row", "set.n", "set.sketch")).alias("s")).select("id", "s.*"), "sets")
    shingles_in_all = described.agg(F.sum("set.n")).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), shingles_in_all * 6 // 10 // SIGNATURES_PER_TASK)
    blocks = texts.mapInPandas(_signature_blocks(parts), "part int, signatures binary, owners binary, ids binary")
    found = stored(blocks.groupBy("part").applyInPandas(_bucket_links, ", ".join(f"{c} {kind}" for c, kind in _FOUND.items())), "buckets")
    candidates = found.where("members IS NULL").select("a", "b").distinct()
    a, b = (sets.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
    possible = stored(candidates.join(a, "a").join(b, "b").where(_possible("n_a", "n_b", "sketch_a", "sketch_b")).select("a", "b"), "candidates")
    buckets = found.where("members IS NOT NULL")

    # Most pairs of a group need no comparison once others have joined it: one
    # pair for each text comes first, then as many as could join the groups, then all.
    groups = components(_checked(possible.groupBy("b").agg(F.min("a").alias("a")), sets, described))

    def between(every_pair: bool) -> DataFrame:
        pairs = _between_groups(possible, groups)
        return pairs.select("a", "b") if every_pair else pairs.groupBy("group_a", "group_b").agg(F.min(F.struct("a", "b")).alias("pair")).select("pair.*")

    for every_pair in (False, True):
        more = stored(between(every_pair), "candidates")
        if more.isEmpty():
            break
        groups = _with_links(groups, _checked(more, sets, described))

    members = _large_buckets(buckets, groups)
    more = stored(_left_apart(members, groups, sets, parts, every_pair=False), "candidates")
    if more.isEmpty():
        return groups
    new = _checked(more, sets, described)
    refuted = stored(more.join(new, ["a", "b"], "left_anti").select(F.col("a").alias("node")), "refuted")
    if not refuted.isEmpty():  # only texts that a refuted pair seemed to join can have links left
        joined = _with_links(groups, more)
        doubtful = joined.join(joined.join(refuted, "node", "left_semi").select("component").distinct(), "component", "left_semi")
        members = members.join(doubtful.select(F.col("node").alias("id")), "id", "left_semi")
    groups = _with_links(groups, new)
    if not refuted.isEmpty():
        more = stored(_left_apart(members, groups, sets, parts, every_pair=True), "candidates")
        if not more.isEmpty():
            groups = _with_links(groups, _checked(more, sets, described))
    return groups


def near_duplicates(docs: DataFrame, key: str, keep: list[str] | None = None) -> DataFrame:
    """The columns `keep` (all by default) of `docs`, and a struct column `duplicates`.

    `docs` needs a string column `text`; `key` orders the texts of a group.
    `duplicates` holds n_shingles, component (the least key of the group) and
    first (true for one row of each group, one with the least key). Texts with
    fewer than five words are one shingle; null and empty texts have none and
    are groups of their own; repeated rows are copies of each other. A column
    of `docs` already named `duplicates` is replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != "duplicates"]
    carried = {c: f"c{i}" for i, c in enumerate(keep) if c != "text"}
    narrow = docs.select("text", F.col(f"`{key}`").alias("key"), *[F.col(f"`{c}`").alias(x) for c, x in carried.items()])
    described = stored(_described(narrow).withColumn("row", F.monotonically_increasing_id()), "shingles")
    groups = linked_sets(described)
    named = described.select("key", "row", F.col("set.n").alias("n"), F.col("set.id").alias("node")).join(groups, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    order = F.struct(F.col("key").isNull().alias("none"), "key", "row")
    least = named.where("component IS NOT NULL").groupBy("component").agg(F.min(order).alias("least"))
    results = named.join(least, "component", "left").select(
        "row",
        F.struct(
            F.col("n").alias("n_shingles"), F.coalesce("least.key", "key").alias("component"), F.coalesce(F.col("least.row") == F.col("row"), F.lit(True)).alias("first")
        ).alias("duplicates"),
    )
    rows = described.select("row", *(["text"] if "text" in keep else []), *carried.values())
    return rows.join(results, "row").select(*[F.col(carried.get(c, "text")).alias(c) for c in keep], "duplicates")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document under `root`."""
    groups = near_duplicates(table(spark, root, "documents").select("doc_id", "text"), "doc_id", ["doc_id"])
    return groups.select("doc_id", "duplicates.n_shingles", F.col("duplicates.component").alias("component_id"))
