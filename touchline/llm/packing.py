"""Pack tokenised documents into sequences of a fixed length, as few as possible.

Only documents longer than a sequence are cut. What is packed is a histogram:
how many pieces there are of each length, at most one number per length however
large the corpus. Bin completion works on it: around the largest piece left, it
enumerates the fillings that no other one dominates, stops at one without
waste, and repeats the filling found as often as the histogram allows. If that
takes more sequences than the tokens need, a branch-and-bound search packs the
pieces of the most wasteful ones anew and takes earlier fillings back, within
the waste that one sequence less allows. Every piece then finds its sequence
from its length and its rank among equal lengths.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchline.llm.common import stored, table

SEQUENCE = 4096
END = 1
#: Words whose ids a task remembers; beyond them it starts anew, which costs time only.
REMEMBERED = 700_000
#: Fillings tried for one sequence before the best one found is taken.
TRIES = 3000
#: Sequences packed anew together, and steps of that search. Packing is NP-hard: beyond them the plan in hand stays, in which every piece has its place.
REPACKED = 40
STEPS = 200_000

# Words of these letters need no normalisation but lower case, and their parts
# are found by the vocabulary's own pattern; all others go through the library whole.
_PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write each byte as a printable letter."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Token ids of texts under a vocabulary that drops white space, one word at a time."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = _byte_letters()
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            written = part if part.isascii() else "".join(self.letters[b] for b in part.encode())
            ids = self.parts[part] = np.array([t.id for t in self.tokenizer.model.tokenize(written)], "<u4").tobytes()
        return ids

    def _word(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if "<|" not in text and _PLAIN.fullmatch(text):
            return b"".join(map(self._part, _PARTS.findall(text.lower())))
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian 32-bit numbers; null has none."""
        words = (text or "").encode("utf-8", "replace").split()
        known = self.words
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            for remembered in (known, self.parts):
                if len(remembered) > REMEMBERED:
                    remembered.clear()
            for word in words:
                if word not in known:
                    known[word] = self._word(word)
        return b"".join(map(known.__getitem__, words))


_encoders: dict[str, WordEncoder] = {}


def token_pieces(text: Column, vocabulary: str, size: int = SEQUENCE) -> Column:
    """Array of (length, crc32 of the ids) of the pieces of a text, an end token included."""

    @F.pandas_udf("lengths array<int>, crcs array<long>")
    def pieces(texts: pd.Series) -> pd.DataFrame:
        encoder = _encoders.setdefault(vocabulary, None) or WordEncoder(vocabulary)
        _encoders[vocabulary] = encoder
        lengths, crcs = [], []
        for text in texts:
            ids = encoder.encode(text) + END.to_bytes(4, "little")
            cut = [ids[i : i + 4 * size] for i in range(0, len(ids), 4 * size)]
            lengths.append([len(c) // 4 for c in cut])
            crcs.append([zlib.crc32(c) for c in cut])
        return pd.DataFrame({"lengths": lengths, "crcs": crcs})

    done = pieces(text)
    return F.arrays_zip(done["lengths"].alias("length"), done["crcs"].alias("crc"))


def _fill(room: int, lengths: list[int], left: dict[int, int]) -> list[int]:
    """The fullest choice of pieces for `room`; larger pieces first, as they dominate smaller ones."""
    best, best_waste, tries = [], room, TRIES

    def search(room: int, top: int, chosen: list[int]) -> bool:
        nonlocal best, best_waste, tries
        at = bisect_right(lengths, min(room, top)) - 1
        if room < best_waste:
            best, best_waste = chosen, room
        while at >= 0 and best_waste and tries > 0:
            tries -= 1
            piece = lengths[at]
            if left[piece] > chosen.count(piece) and search(room - piece, piece, [*chosen, piece]):
                return True
            at -= 1
        return not best_waste

    search(room, room, [])
    return best


def _undominated(left: Counter, room: int, allowed: int) -> Iterator[tuple[list[int], int]]:
    """Fillings of `room` that waste at most `allowed`, with their waste, fuller pieces first.

    Left out are fillings in which a piece left over would still fit, beside the
    others or in place of a smaller one: the larger piece can always go there.
    """
    lengths = sorted((n for n in left if left[n]), reverse=True)
    sums = [0]
    for n in reversed(lengths):
        sums.append(sums[-1] + n * left[n])

    def choose(at: int, room: int, chosen: list[int]) -> Iterator[tuple[list[int], int]]:
        if room - sums[len(lengths) - at] > allowed:
            return
        if at == len(lengths):
            spare = [n for n in lengths if left[n] > chosen.count(n)]
            if not any(n <= room or any(p < n <= room + p for p in chosen) for n in spare):
                yield chosen, room
            return
        n = lengths[at]
        for k in range(min(left[n], room // n), -1, -1):
            yield from choose(at + 1, room - k * n, chosen + [n] * k)

    return choose(0, room, [])


def repack(fillings: list[list[int]], size: int) -> list[list[int]]:
    """The same pieces in the fewest sequences that the search finds; `fillings` itself if it finds none better."""
    left = Counter(n for filling in fillings for n in filling)
    total, steps = sum(n * k for n, k in left.items()), STEPS

    def search(allowed: int) -> list[list[int]] | None:
        nonlocal steps
        if not +left:
            return []
        largest = max(+left)
        left[largest] -= 1
        for filling, waste in _undominated(left, size - largest, allowed):
            steps -= 1 + len(filling)
            left.subtract(filling)
            rest = search(allowed - waste)
            left.update(filling)
            if rest is not None or steps <= 0:
                break
        else:
            rest = None
        left[largest] += 1
        return None if rest is None else [[largest, *filling], *rest]

    best = fillings
    # no two pieces over half a sequence share one
    least = max(-(-total // size), sum(k for n, k in left.items() if 2 * n > size))
    while len(best) > least and steps > 0:
        better = search((len(best) - 1) * size - total)
        if better is None:
            break
        best = better
    return best


def plan_sequences(histogram: dict[int, int], size: int = SEQUENCE) -> list[tuple[list[int], int]]:
    """Fillings and how many sequences get each; `histogram` has the number of pieces of each length."""
    left = {n: k for n, k in histogram.items() if k}
    needed = -(-sum(n * k for n, k in left.items()) // size)
    plan = []
    while left:
        lengths = sorted(left)
        largest = lengths[-1]
        left[largest] -= 1
        filling = [largest, *_fill(size - largest, lengths, left)]
        left[largest] += 1
        copies = min(left[n] // filling.count(n) for n in set(filling))
        plan.append((filling, copies))
        for n in set(filling):
            left[n] -= copies * filling.count(n)
            if not left[n]:
                del left[n]
    if sum(copies for _, copies in plan) == needed:
        return plan
    kept, again = [], []
    for filling, copies in sorted(plan, key=lambda p: sum(p[0])):
        taken = min(copies, REPACKED - len(again))
        again += [filling] * taken
        if copies > taken:
            kept.append((filling, copies - taken))
    return kept + [(filling, 1) for filling in repack(again, size)]


def _places(plan: list[tuple[list[int], int]]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per length: first rank, first sequence and offset of each run of equal places."""
    runs: dict[int, list[tuple[int, int, int]]] = {}
    ranks: dict[int, int] = {}
    sequence = 0
    for filling, copies in plan:
        offset = 0
        for n in filling:
            runs.setdefault(n, []).append((ranks.get(n, 0), sequence, offset))
            ranks[n] = ranks.get(n, 0) + copies
            offset += n
        sequence += copies
    return {n: tuple(np.array(r, np.int64).T) for n, r in runs.items()}


def pack(docs: DataFrame, vocabulary: str, keep: list[str], size: int = SEQUENCE) -> DataFrame:
    """One row for each piece of each text, with its place in a sequence.

    `docs` needs a string column `text`; the columns `keep` are carried along.
    The column `packed` holds piece, start (ids of the text before it), length,
    ids_crc32, sequence_id and offset. Null and empty texts are an end token
    alone; repeated rows are packed one by one; an empty table stays empty.
    """
    cut = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"), F.posexplode(token_pieces(F.col("text"), vocabulary, size)).alias("piece", "p")
    )
    pieces = stored(cut.select("doc", "piece", F.col("p.length").alias("length"), F.col("p.crc").alias("crc"), F.monotonically_increasing_id().alias("row")), "pieces")
    part = F.shiftright("row", 33).alias("part")
    counts = pieces.groupBy("length", part).agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = _places(plan_sequences(histogram, size))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        found = np.zeros((len(lengths), 2), np.int64)
        for n, at in lengths.groupby(lengths).indices.items():
            firsts, sequences, offsets = places[int(n)]
            rank = ranks.to_numpy()[at]
            run = np.searchsorted(firsts, rank, "right") - 1
            found[at, 0], found[at, 1] = sequences[run] + rank - firsts[run], offsets[run]
        return pd.DataFrame(found, columns=["sequence_id", "offset"])

    within = F.row_number().over(Window.partitionBy("part", "length").orderBy("row")) - 1
    ranked = pieces.select("*", part).withColumn("within", within).join(offsets, ["part", "length"])
    placed = ranked.withColumn("at", place("length", F.col("before") + F.col("within")))
    return placed.select(
        "doc.*",
        F.struct(
            "piece", (F.col("piece").cast("long") * size).alias("start"), F.col("length").cast("long").alias("length"), F.col("crc").alias("ids_crc32"), "at.sequence_id", "at.offset"
        ).alias("packed"),
    )


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Places of all documents under `root` in sequences of 4096 tokens.

    `tokenizers` is the folder with the vocabulary files, by default TOKENIZER_DIR.
    """
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(table(spark, root, "documents"), vocabulary, ["doc_id"]).select("doc_id", "packed.*")
