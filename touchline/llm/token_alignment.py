"""Alignment of two tokenizers: which of their tokens cover the same bytes of a text.

Both tokenizers cut a text into tokens. Tokens link where their bytes overlap,
and linked tokens form groups that end where both tokenizers end a token. To
find the groups, every token points to the farthest token that it overlaps;
following all pointers at once, twice as far in each step, soon leaves every
token at the last one of its group.

Neither tokenizer joins letters across a blank between two words, so each
distinct word of a block of texts is encoded and aligned once. How many
documents link two tokens is counted over the whole corpus: each block sends its
distinct links with their numbers of documents, and gets the totals back.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.common import pack_numbers, stored, table, unpack_numbers

BLOCK_BYTES = 1 << 22
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = "▁"
_WORD_BREAK = re.compile(r"(?<=\S) (?=\S)")


class Tokenizers:
    """A byte-level vocabulary of ranks and a SentencePiece model, with the bytes of each token."""

    def __init__(self, ranks_path: str, pieces_path: str):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.ranks = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes_a[rank] = token
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(names)]
        self.length_a, self.length_b = (np.array([len(t) for t in tokens]) for tokens in (self.bytes_a, self.bytes_b))
        self.numbers = max(len(self.bytes_a), len(self.bytes_b))
        #: every id with what can follow it: another token of its side, the other side, the next group
        self.written = [f"{i}{end}" for end in ",|;" for i in range(self.numbers)]
        #: whether no piece goes on after a blank, so that words can be encoded one by one
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in names)

    def words(self, text: str) -> list[str]:
        """A text with a blank before it, cut before single blanks; the blank that starts each part is left out."""
        return _WORD_BREAK.split(text) if self.by_word else [text]

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]], np.ndarray]:
        """Ids of both tokenizers for each word with a blank before it, and whether both give back its bytes.

        The byte-level one always does.
        """
        words = [" " + w for w in words]
        b = self.pieces.encode([w[1:] for w in words], num_threads=1)
        same = [b"".join(map(self.bytes_b.__getitem__, ids)) == w.encode() for w, ids in zip(words, b)]
        return list(map(self.ranks.encode_ordinary, words)), b, np.array(same, bool)


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups of two token sequences that cover the same bytes, given where each token ends.

    Returns the group of each token of A and of B, counted from 0, and the links
    as two arrays of token positions.
    """
    n = len(ends_a)
    to_b, to_a = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    both = ends_b[to_b] == ends_a if n else np.empty(0, bool)
    farthest = np.concatenate([np.where(both, np.arange(n), n + to_b), to_a])
    while True:
        further = farthest[farthest]
        if np.array_equal(further, farthest):
            break
        farthest = further
    groups = (np.cumsum(both) - 1)[farthest]
    first = np.searchsorted(ends_b, np.concatenate([[0], ends_a[:-1]]), "right") if n else to_b
    spans = to_b - first + 1
    link_a = np.repeat(np.arange(n), spans)
    link_b = np.arange(len(link_a)) + np.repeat(first - np.cumsum(spans) + spans, spans)
    return groups[:n], groups[n:], link_a, link_b


def _align_words(tokenizers: Tokenizers, words: list[str]) -> tuple[np.ndarray, np.ndarray, list[str], np.ndarray, np.ndarray]:
    """Encode and align each word.

    Returns whether each word can be aligned, its numbers of tokens of A and B,
    groups and links, its groups as text with `;` after each, and for each link its word and the two
    ids as one number.
    """
    a, b, same = tokenizers.encode(words)
    a, b = ([ids if s else [] for ids, s in zip(side, same)] for side in (a, b))
    (ids_a, word_a), (ids_b, word_b) = (
        (np.array([i for ids in side for i in ids], np.int64), np.repeat(np.arange(len(words)), [len(ids) for ids in side])) for side in (a, b)
    )
    groups_a, groups_b, link_a, link_b = align(np.cumsum(tokenizers.length_a[ids_a]), np.cumsum(tokenizers.length_b[ids_b]))
    # both tokenizers end a token where a word ends, so that no group or link reaches over two words
    ends_a, ends_b = (np.diff(g, append=-1) != 0 for g in (groups_a, groups_b))
    n = np.stack([np.bincount(w, minlength=len(words)) for w in (word_a, word_b, word_a[ends_a], word_a[link_a])], axis=1)
    numbers = np.empty(len(ids_a) + len(ids_b), np.int32)  # group by group, first its tokens of A, then those of B
    numbers[np.arange(len(ids_a)) + np.searchsorted(groups_b, groups_a)] = ids_a + tokenizers.numbers * ends_a
    numbers[np.arange(len(ids_b)) + np.searchsorted(groups_a, groups_b, "right")] = ids_b + 2 * tokenizers.numbers * ends_b
    written, at = list(map(tokenizers.written.__getitem__, numbers.tolist())), np.cumsum(n[:, 0] + n[:, 1]).tolist()
    texts = ["".join(written[x:y]) for x, y in zip([0, *at], at)]
    return same, n, texts, word_a[link_a], ids_a[link_a] * len(tokenizers.bytes_b) + ids_b[link_b]


def _distinct(numbers: np.ndarray) -> np.ndarray:
    numbers = np.sort(numbers)
    return numbers[np.diff(numbers, prepend=-1) != 0]


def _align_block(tokenizers: Tokenizers, texts: list[str | None], written_as: Callable[[str], str]) -> tuple[dict[str, list], dict[str, np.ndarray], np.ndarray]:
    """Columns of the texts and of the distinct links of a block, and the words that hold each link in turn."""
    split = [tokenizers.words(t) if t else [] for t in texts]
    size = np.array([len(words) for words in split])
    coded = pa.array([w for words in split for w in words], pa.large_string()).dictionary_encode()
    same, n, written, link_word, link = _align_words(tokenizers, coded.dictionary.to_pylist())
    codes, doc = coded.indices.to_numpy(), np.repeat(np.arange(len(texts)), size)
    whole = np.bincount(doc[~same[codes]], minlength=len(texts)) == 0
    codes, doc = codes[whole[doc]], doc[whole[doc]]
    offsets = np.concatenate([[0], np.cumsum(size * whole)])
    groups = [written_as("".join(map(written.__getitem__, codes[x:y].tolist()))[:-1]) if y > x else "" for x, y in zip(offsets, offsets[1:])]
    totals = [np.bincount(doc, n[codes, k], len(texts)).astype(np.int64) for k in range(4)]
    documents = {"totals": [dict(zip(("n_a", "n_b", "n_groups", "n_links"), t)) for t in zip(*map(np.ndarray.tolist, totals))], "groups": groups}
    documents["words"] = [pack_numbers(codes[x:y]) if y > x else b"" for x, y in zip(offsets, offsets[1:])]
    documents["n"] = size * whole

    pairs, pair = np.unique(link, return_inverse=True)
    order = np.argsort(link_word, kind="stable")
    first = np.concatenate([[0], np.cumsum(n[:, 3])])
    in_doc = _distinct(doc << 32 | codes)  # each word of a text once
    word, spans = in_doc & 0xFFFFFFFF, n[in_doc & 0xFFFFFFFF, 3]
    at = np.arange(spans.sum()) + np.repeat(first[word] - np.cumsum(spans) + spans, spans)
    in_doc = _distinct(np.repeat(in_doc >> 32, spans) << 32 | pair[order[at]])
    by_pair = np.argsort(pair, kind="stable")
    links = {"link": pairs, "n": np.bincount(in_doc & 0xFFFFFFFF, minlength=len(pairs)), "held": np.bincount(pair, minlength=len(pairs))}
    return documents, links, link_word[by_pair]


_tokenizers: dict[tuple[str, str], Tokenizers] = {}


def align_tokenizers(docs: DataFrame, ranks: str, pieces: str, keep: list[str] | None = None, written_as: Callable[[str], str] = str) -> DataFrame:
    """The columns `keep` (all by default) of `docs`, and a struct column `alignment`.

    `docs` needs a string column `text`, which both tokenizers see with a blank
    before it. A is the vocabulary of ranks at the path `ranks`, B the
    SentencePiece model at `pieces`; every executor must be able to read both.

    `alignment` holds the numbers of tokens n_a and n_b, n_groups and n_links,
    `groups` as text (`a1,a2|b1;a3|b2,b3` in the order of the text, passed through
    `written_as`), n_best (links that no other link of their A token outnumbers)
    and count_sum. A link's number is that of the documents that have it, in all
    of `docs`. Null and empty texts, and those that a tokenizer doesn't give back
    byte for byte, have no tokens: zeros and empty groups. Repeated rows count as
    documents of their own; an empty table stays empty. A column of `docs`
    already named `alignment` is replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != "alignment"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"), F.col("text").cast("string").alias("text"))
    totals = "struct<n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint>"
    kept = rows.schema["doc"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (ranks, pieces) not in _tokenizers:
            _tokenizers[ranks, pieces] = Tokenizers(ranks, pieces)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = np.cumsum(pa.compute.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(sizes // BLOCK_BYTES, prepend=-1, append=-1))
            for begin, end in zip(cuts, cuts[1:]):
                part = batch.slice(begin, end - begin)
                documents, links, holders = _align_block(_tokenizers[ranks, pieces], part["text"].to_pylist(), written_as)
                texts = {
                    "doc": part["doc"], "totals": pa.array(documents["totals"]), "groups": pa.array(documents["groups"], pa.string()),
                    "packed": pa.array(documents["words"], pa.binary()), "n": pa.array(documents["n"]),
                }
                words = {"packed": pa.array([pack_numbers(holders)]), "n": pa.array([len(holders)])}
                links = {c: pa.array(v) for c, v in links.items()}
                for some in (texts, words, links):
                    n = len(some["n"])
                    arrays = [some[c] if c in some else pa.nulls(n, (texts | links)[c].type) for c in names]
                    yield pa.RecordBatch.from_arrays([pa.array([block] * n, pa.int64()), *arrays], ["block", *names])
                block += 1

    names = ["doc", "totals", "groups", "packed", "n", "link", "held"]
    found = stored(rows.mapInArrow(blocks, f"block long, doc {kept}, totals {totals}, groups string, packed binary, n long, link long, held long"), "aligned")
    links = found.where("link IS NOT NULL")
    width = sentencepiece.SentencePieceProcessor(model_file=pieces).get_piece_size()
    same_a = Window.partitionBy(F.expr(f"link div {width}"))
    counts = links.groupBy("link").agg(F.sum("n").alias("count")).withColumn("best", F.col("count") == F.max("count").over(same_a))
    back = links.select("block", "link", "held").join(counts, "link").select(F.col("block").alias("home"), F.col("link").alias("pair"), F.col("held").alias("words"), "count", "best")

    def add_up(texts: pa.Table, links: pa.Table) -> pa.Table:
        """Sums over the links of each text, by way of the sums over each word's links."""
        is_text = texts["totals"].is_valid()
        words, texts = texts.filter(pa.compute.invert(is_text)), texts.filter(is_text)
        links, sizes = links.sort_by("pair"), texts["n"].to_numpy()
        codes, link_words = (
            np.concatenate([np.empty(0, np.int32), *[unpack_numbers(p.as_buffer(), n) for p, n in zip(rows["packed"], rows["n"].to_pylist()) if n]]) for rows in (texts, words)
        )
        n = max(codes.max(initial=-1), link_words.max(initial=-1)) + 1
        spans, doc = links["words"].to_numpy(), np.repeat(np.arange(len(texts)), sizes)
        sums = []
        for name in ("best", "count"):
            per_word = np.bincount(link_words, np.repeat(links[name].to_numpy().astype(np.float64), spans), n)
            sums.append(pa.array(np.bincount(doc, per_word[codes], len(texts)).astype(np.int64)))
        return pa.table([texts["doc"], texts["totals"], texts["groups"], *sums], ["doc", "totals", "groups", "n_best", "count_sum"])

    texts = found.where("link IS NULL").select("block", "doc", "totals", "groups", "packed", "n")
    summed = texts.groupBy("block").cogroup(back.groupBy("home")).applyInArrow(add_up, f"doc {kept}, totals {totals}, groups string, n_best long, count_sum long")
    return summed.select("doc.*", F.struct("totals.*", "groups", "n_best", "count_sum").alias("alignment"))


def sha256(text: str) -> str:
    """Lower-case hex digest of a text in UTF-8."""
    return hashlib.sha256(text.encode()).hexdigest()


def document_alignments(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer cut every document under `root`, with a digest of the groups.

    `tokenizers` is the folder with the vocabulary files, by default TOKENIZER_DIR.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    paths = (os.path.join(folder, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    found = align_tokenizers(table(spark, root, "documents"), *paths, ["doc_id"], sha256)
    return found.select("doc_id", "alignment.*").withColumnRenamed("groups", "groups_sha256")
