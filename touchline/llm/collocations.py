"""Collocations: phrases whose words stand together far more often than apart.

Every word starts a suffix, the words up to the end of its piece of a sentence,
of which the first few count. Suffixes that start alike are brought to the same
task: a sample of suffixes cuts their sorted order into ranges of like size, so
that no word, however frequent, fills a task of its own. A task counts phrases
by three-way quicksort, one word position at a time: the suffixes that share a
phrase end up in one part, whose size is the phrase's count, and parts below the
least count are given up. Only the phrases that a range border cuts through are
counted in several tasks and added up.

Before the exchange each task merges equal suffixes of its own texts, so that
copies of a text cost little.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.common import pack_numbers, stored, table, unpack_numbers

#: Words of the longest phrase.
LONGEST = 5
#: Suffixes that a task sorts at a time.
BLOCK = 1 << 20
#: Bytes of text for each range of suffixes, and sampled suffixes for each range.
RANGE_BYTES, SAMPLES = 1 << 24, 32

PIECE_END = re.compile(rb"[.,;:!?\n\x0b\x0c\r]")
_KIND = np.zeros(256, np.uint8)
_KIND[[9, 32]] = 1
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2


def _text_blocks(texts: pa.Array, size: int = 1 << 23) -> Iterator[bytes]:
    """Texts in lower case A-Z, joined by line ends to blocks of about `size` bytes; longer ones are cut where a piece ends."""
    block, length = [], 0
    for text in texts:
        data = (text.as_py() or "").encode("utf-8", "surrogatepass").lower()
        begin = 0
        while len(data) - begin > size:
            end = PIECE_END.search(data, begin + size)
            if not end:
                break
            yield data[begin : end.end()]
            begin = end.end()
        block.append(data[begin:])
        length += len(data) - begin
        if length > size:
            yield b"\n".join(block)
            block, length = [], 0
    yield b"\n".join(block)


def split_words(data: bytes) -> tuple[pa.Array, np.ndarray]:
    """Words of a text in UTF-8, and for each the number of the piece that it stands in."""
    codes = np.frombuffer(data, np.uint8)
    kind = _KIND[codes]
    edges = np.flatnonzero(np.diff(kind == 0, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    letters = codes[kind == 0]
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters))
    return words, np.cumsum(kind == 2)[starts] if len(starts) else starts


def _suffix_rows(words: pa.Array, pieces: np.ndarray, begin: int, end: int, borders: list[list[str]]) -> tuple[pa.Array, np.ndarray]:
    """A sorted vocabulary, and rows of its numbers (from 1, 0 where a suffix has ended).

    The rows of `borders` come first, then one for each word from `begin` to `end`.
    """
    until, n = min(len(words), end + LONGEST - 1), end - begin
    border_words = pa.array([w for b in borders for w in b], pa.large_string())
    coded = pa.concat_arrays([border_words, words.slice(begin, until - begin)]).dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(1, len(order) + 1)
    codes = rank[coded.indices.to_numpy()]
    rows, at = np.zeros((LONGEST, len(borders) + n), np.int64), 0
    for i, border in enumerate(borders):
        rows[: len(border), i] = codes[at : at + len(border)]
        at += len(border)
    codes, pieces = codes[at:], pieces[begin:until]
    for k in range(LONGEST):
        here = codes[k : k + n]
        rows[k, len(borders) : len(borders) + len(here)] = here * (pieces[k : k + n] == pieces[: len(here)])
    return coded.dictionary.take(pa.array(order)), rows


def sorted_suffixes(texts: pa.Array, borders: list[list[str]]) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
    """Distinct suffixes of the texts as (range, vocabulary, rows of its numbers from 1, counts), for the ranges between `borders`."""
    for data in _text_blocks(texts):
        words, pieces = split_words(data)
        for begin in range(0, len(words), BLOCK):
            vocabulary, rows = _suffix_rows(words, pieces, begin, min(len(words), begin + BLOCK), borders)
            # a block has fewer than 2 ** 21 words, so that three fit in one number
            first, last = rows[0] << 42 | rows[1] << 21 | rows[2], rows[3] << 21 | rows[4]
            order = np.lexsort((last, first))  # equal rows keep their order: a border comes before its equals
            is_border = order < len(borders)
            ranges, order = np.cumsum(is_border)[~is_border], order[~is_border]
            first, last = first[order], last[order]
            starts = np.flatnonzero((np.diff(first, prepend=-1) != 0) | (np.diff(last, prepend=-1) != 0))
            counts, rows, ranges = np.diff(starts, append=len(order)), rows[:, order[starts]], ranges[starts]
            cuts = np.flatnonzero(np.diff(ranges, prepend=-1, append=-1))
            for a, b in zip(cuts, cuts[1:]):
                used, local = np.unique(rows[:, a:b], return_inverse=True)
                yield int(ranges[a]), vocabulary.take(pa.array(used[used > 0] - 1)), local.reshape(LONGEST, -1) + int(used[0] > 0), counts[a:b]


def count_phrases(rows: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Phrases at the start of at least `least` suffixes, with their counts, by multikey three-way quicksort.

    A column of `rows` holds the numbers of a suffix's words and 0 after its
    end; `counts` says how often the suffix occurs.
    """
    parts = [((), np.arange(rows.shape[1], dtype=np.int32))]
    while parts:
        phrase, members = parts.pop()
        if len(members) < least and counts[members].sum() < least:
            continue
        keys = rows[len(phrase)][members]
        pivot = keys[len(keys) // 2]
        parts += [(phrase, members[keys < pivot]), (phrase, members[keys > pivot])]
        members = members[keys == pivot]
        n = int(counts[members].sum())
        if pivot and n >= least:
            longer = (*phrase, int(pivot))
            yield longer, n
            if len(longer) < len(rows):
                parts.append((longer, members))


def _count_range(vocabularies: list[pa.Array], blocks: list[np.ndarray], counts: np.ndarray, borders: list[list[str]], least: int) -> dict[tuple[str, ...], int]:
    """Counts of the phrases of one range; those that one of its borders cuts through count however rare they are here."""
    words = pa.concat_arrays(vocabularies).dictionary_encode()
    numbers = np.concatenate([[0], words.indices.to_numpy() + 1]).astype(np.int32)
    at, rows = 0, []
    for vocabulary, block in zip(vocabularies, blocks):
        rows.append(numbers[np.where(block > 0, block + at, 0)])
        at += len(vocabulary)
    rows, words = np.concatenate(rows, axis=1), words.dictionary.to_pylist()
    found = {tuple(words[i - 1] for i in phrase): n for phrase, n in count_phrases(rows, counts, least)}
    number = {w: i for i, w in enumerate(words, 1)} if borders else {}
    for border in borders:
        alike = np.ones(len(counts), bool)
        for k, word in enumerate(border):
            alike &= rows[k] == number.get(word, -1)
            found[tuple(border[: k + 1])] = int(counts[alike].sum())
    return found | {(): int(counts.sum())}


def range_borders(texts: DataFrame, range_bytes: int = RANGE_BYTES) -> dict[str, list[list[str]]]:
    """Suffixes that cut the sorted order of each language's suffixes into ranges of like size.

    They decide where suffixes are counted, not what is counted. One suffix is
    looked at for every `range_bytes / SAMPLES` bytes of text, so that what
    reaches the driver is bounded by the number of ranges.
    """
    spacing = max(1, range_bytes // SAMPLES)
    schema = pa.schema([("lang", pa.string()), ("suffix", pa.list_(pa.string()))])

    def samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = spacing // 2
        for batch in batches:
            found = []
            for lang, text in zip(batch["lang"], batch["text"]):
                data = text.as_buffer() if text.is_valid else b""
                while at < len(data):
                    near = re.split(rb"[^\x21-\xff]", bytes(data[at : at + 2000]), maxsplit=1)[-1]
                    words, pieces = split_words(near.decode("utf-8", "ignore").encode().lower())
                    found.append({"lang": lang.as_py(), "suffix": words[: min(LONGEST, int((pieces == pieces[:1]).sum()))].to_pylist()})
                    at += spacing
                at -= len(data)
            yield pa.RecordBatch.from_pylist(found, schema)

    by_language: dict[str, list[list[str]]] = {}
    for r in texts.mapInArrow(samples, "lang string, suffix array<string>").where("size(suffix) > 0").collect():
        by_language.setdefault(r["lang"], []).append(r["suffix"])
    borders = {}
    for lang, found in by_language.items():
        found.sort(key=lambda suffix: [w.encode() for w in suffix])
        chosen = found[SAMPLES::SAMPLES]
        borders[lang] = [s for s, before in zip(chosen, [None, *chosen]) if s != before]
    return borders


def phrase_counts(docs: DataFrame, least: int = 100, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Rows (lang, phrase, size, n) for every phrase of one to five words that occurs `least` times in a language.

    The empty phrase, of size 0, has the number of all words of the language.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    borders = docs.sparkSession.sparkContext.broadcast(range_borders(texts, range_bytes))
    block = pa.schema(
        [("lang", pa.string()), ("range", pa.int32()), ("vocabulary", pa.binary()), ("suffixes", pa.binary()), ("counts", pa.binary()), ("letters", pa.int32()), ("n", pa.int32())]
    )
    phrase = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("size", pa.int32()), ("n", pa.int64())])

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                texts = batch.filter(pc.equal(batch["lang"], lang))["text"]
                for number, vocabulary, rows, counts in sorted_suffixes(texts, borders.value.get(lang, [])):
                    words = " ".join(vocabulary.to_pylist()).encode()
                    row = (lang, number, pa.compress(words, "zstd", asbytes=True), pack_numbers(rows), pack_numbers(counts), len(words), len(counts))
                    yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row], block.names).cast(block)

    def counted(key: tuple[pa.Scalar, ...], blocks: pa.Table) -> pa.Table:
        lang, number = key[0].as_py(), key[1].as_py()
        cuts = borders.value.get(lang, [])
        vocabularies, rows, counts = [], [], []
        for words, suffix, count, letters, n in zip(*(blocks[c] for c in block.names[2:5]), *(blocks[c].to_pylist() for c in block.names[5:])):
            vocabularies.append(split_words(pa.decompress(words.as_buffer(), letters, "zstd", asbytes=True))[0])
            rows.append(unpack_numbers(suffix.as_buffer(), LONGEST * n).reshape(LONGEST, n))
            counts.append(unpack_numbers(count.as_buffer(), n))
        found = _count_range(vocabularies, rows, np.concatenate(counts), cuts[max(0, number - 1) : number + 1], least)
        return pa.Table.from_pylist([{"lang": lang, "phrase": " ".join(p), "size": len(p), "n": n} for p, n in found.items()], phrase)

    blocks = texts.mapInArrow(suffixes, "lang string, range int, vocabulary binary, suffixes binary, counts binary, letters int, n int")
    parts = blocks.groupBy("lang", "range").applyInArrow(counted, "lang string, phrase string, size int, n long")
    return parts.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0))


def find_collocations(docs: DataFrame, least: int = 100, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Phrases of two to five words that occur `least` times, scored: (lang, phrase, a, l, r, n, score).

    `docs` needs the columns `text` and `lang`; languages are counted apart, and
    null is the language `und`. Words stand between blanks and tabs, and no
    phrase reaches over a punctuation mark or line end. A phrase that occurs `a`
    times among `n` words is cut in two where that speaks most against it: its
    parts occur `l` and `r` times, and the score is 1000 a n / (l r), rounded
    down. Phrases that only occur inside one longer phrase are left out. Null
    and empty texts have no words, repeated rows count each time, and an empty
    table gives no phrases.
    """
    counts = stored(phrase_counts(docs, least, range_bytes), "phrases")
    known = counts.where("size > 0").select("lang", "phrase", "n")
    candidates = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    def words(begin: Column, size: Column) -> Column:
        return F.array_join(F.slice("words", begin, size), " ")

    k = F.col("k")
    cuts = (
        candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
        .select("lang", "phrase", "a", "k", words(F.lit(1), k).alias("first"), words(k + 1, F.col("size") - k).alias("rest"))
        .join(known.toDF("lang", "first", "l"), ["lang", "first"])
        .join(known.toDF("lang", "rest", "r"), ["lang", "rest"])
        .join(counts.where("size = 0").select("lang", F.col("n").alias("total")), "lang")
        .withColumn("score", F.expr("(1000 * CAST(a AS DECIMAL(16,0)) * CAST(total AS DECIMAL(16,0))) div (CAST(l AS DECIMAL(16,0)) * CAST(r AS DECIMAL(16,0)))"))
    )
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r", F.col("total").alias("n"))).alias("cut"))
    # a phrase inside a longer one of the same count is also inside one that is a single word longer
    inner = (
        candidates.where("size > 2")
        .select("lang", "a", F.explode(F.array(words(F.lit(1), F.col("size") - 1), words(F.lit(2), F.col("size") - 1))).alias("phrase"))
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    return (
        lowest.join(inner, ["lang", "phrase"], "left")
        .where("longer IS NULL OR longer < a")
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.n", "cut.score")
    )


def top_collocations(spark: SparkSession, root: str, top: int = 2000) -> DataFrame:
    """The `top` phrases of each language of the documents under `root`, by score."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    found = find_collocations(table(spark, root, "documents"))
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
