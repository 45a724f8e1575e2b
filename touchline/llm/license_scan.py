"""License scan: find license notices and rights statements inside texts.

A notice is a short text with mandatory key phrases in brackets. The index
holds, for the rarest words of each notice, the notice and the word's position
in it. A document looks up its own words there; where several of a notice's
rare words agree on the place at which the notice would start, the words around
are compared, and the notice is found if every key phrase stands in its place.
How rare a word is comes from the number of documents that hold it.

Only DataFrame expressions touch the texts, and no text is shuffled.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import let, table

#: Phrases that name a license or reserve rights wherever they stand, with their labels.
PHRASES = [
    ("[cc by]", "cc-by"),
    ("[general public license]", "gpl"),
    ("[all rights reserved]", "reserved"),
]

#: Notices of common licenses with their labels; key phrases in brackets must stand as they are.
NOTICES = [
    ("released under the [mit license]", "mit"),
    ("[permission is hereby granted free of charge] to any person obtaining a copy of this software", "mit"),
    ("licensed under the [apache license] version [2 0]", "apache-2.0"),
    ("licensed under the [apache license 2 0]", "apache-2.0"),
    ("gnu [general public license] version [2]", "gpl-2.0"),
    ("gnu [general public license] version [3]", "gpl-3.0"),
    ("gnu [lesser general public license]", "lgpl"),
    ("gnu [affero general public license]", "agpl"),
    ("subject to the terms of the [mozilla public license]", "mpl"),
    ("under the terms of the [eclipse public license]", "epl"),
    ("[redistribution and use in source and binary forms] with or without modification are permitted", "bsd"),
    ("released under the [bsd license]", "bsd"),
    ("[bsd 2 clause] license", "bsd"),
    ("[bsd 3 clause] license", "bsd"),
    ("[permission to use copy modify and or distribute this software] for any purpose with or without fee", "isc"),
    ("this is free and unencumbered software [released into the public domain]", "public-domain"),
    ("dedicated to the [public domain]", "public-domain"),
    ("[cc0]", "cc0"),
    ("licensed under [cc by sa]", "cc-by-sa"),
    ("licensed under [cc by nc]", "cc-by-nc"),
    ("licensed under [cc by nd]", "cc-by-nd"),
    ("licensed under [cc by nc sa]", "cc-by-nc-sa"),
    ("licensed under [cc by nc nd]", "cc-by-nc-nd"),
    ("licensed under a [creative commons attribution] international license", "cc-by"),
    ("licensed under a [creative commons attribution sharealike] international license", "cc-by-sa"),
    ("licensed under a [creative commons attribution noncommercial] international license", "cc-by-nc"),
    ("this document is [proprietary and confidential]", "proprietary"),
]


def plain_words(text: Column) -> Column:
    """Words of letters and digits with A-Z in lower case; all non-ASCII characters count as letters.

    Splitting takes a quarter of the time of matching every word.
    """
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def read_notice(notice: str) -> tuple[list[str], list[int]]:
    """Words of a notice, and the positions of those inside brackets."""
    words, keys, inside = [], [], False
    for token in re.findall(r"[\[\]]|[^\s\[\]]+", notice):
        if token in "[]":
            inside = token == "["
        else:
            if inside:
                keys.append(len(words))
            words.append(token)
    return words, keys


def document_frequencies(texts: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many rows of the column `text` each word of a short `vocabulary` occurs."""
    known = F.array_intersect(plain_words(F.col("text")), F.lit(vocabulary))
    return {r["word"]: r["count"] for r in texts.select(F.explode(known).alias("word")).groupBy("word").count().collect()}


def rare_positions(words: list[str], frequencies: dict[str, int]) -> list[int]:
    """Positions of the rarer half of a notice's words, at least one."""
    order = sorted(range(len(words)), key=lambda p: (frequencies.get(words[p], 0), p))
    return order[: max(1, len(words) // 2)]


def _places(words: Column, notices: list[tuple[str, str]], frequencies: dict[str, int]) -> Column:
    """Array of (at, notice, share) for every notice found in an array of words, by place."""
    parsed = [read_notice(n) for n, _ in notices]
    postings: dict[str, list[tuple[int, int]]] = {}
    needed = []
    for number, (parts, _) in enumerate(parsed):
        rare = rare_positions(parts, frequencies)
        needed.append((len(rare) + 1) // 2)
        for position in rare:
            postings.setdefault(parts[position], []).append((number, position))
    entries = {w: F.array(*[F.struct(F.lit(n).alias("notice"), F.lit(p).alias("position")) for n, p in found]) for w, found in postings.items()}
    index = F.create_map(*[c for w, found in entries.items() for c in (F.lit(w), found)])
    templates = F.array(
        *[F.struct(F.lit(parts).alias("words"), F.lit(keys).alias("keys"), F.lit(n).alias("needed")) for (parts, keys), n in zip(parsed, needed)]
    )
    hits = F.array_compact(F.transform(words, lambda w, i: F.when(w.isin(*postings), i)))

    def votes(at: Column) -> Column:
        return F.transform(index[F.get(words, at)], lambda p: F.struct((at - p["position"]).alias("at"), p["notice"].alias("notice")))

    def agreed(starts: Column) -> Column:
        """Starts that enough rare words agree on, once each."""
        return F.filter(
            starts,
            lambda s, i: (s["at"] >= 0)
            & ((i == 0) | (F.get(starts, i - 1) != s))
            & F.coalesce(F.get(starts, i + F.get(templates, s["notice"])["needed"] - 1) == s, F.lit(False)),
        )

    def compared(start: Column) -> Column:
        template = F.get(templates, start["notice"])
        same = F.filter(
            F.sequence(F.lit(0), F.size(template["words"]) - 1),
            lambda p: F.coalesce(F.get(words, start["at"] + p) == F.get(template["words"], p), F.lit(False)),
        )
        return F.struct(
            start["at"].cast("long").alias("at"),
            start["notice"].alias("notice"),
            (F.size(same) / F.size(template["words"])).alias("share"),
            (F.size(F.array_except(template["keys"], same)) == 0).alias("whole"),
        )

    found = let(F.sort_array(F.flatten(F.transform(hits, votes))), lambda starts: F.transform(agreed(starts), compared))
    none = F.array().cast("array<struct<at:bigint,notice:int,share:double,whole:boolean>>")
    return F.when(F.size(hits) == 0, none).otherwise(F.filter(found, lambda f: f["whole"]))


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]], keep: list[str] | None = None) -> DataFrame:
    """The columns `keep` (all by default) of `docs`, and a struct column `licenses`.

    `docs` needs a string column `text`; `notices` holds pairs of a notice and
    its label, in lower case and without punctuation. `licenses` holds n_words
    and `found`, an array of (at, notice, label, share) by place: the word at
    which the notice starts, its number in `notices`, and the share of its words
    that stand in place. Null and empty texts have no words and nothing found;
    repeated rows get equal results; an empty table stays empty. A column of
    `docs` already named `licenses` is replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != "licenses"]
    frequencies = document_frequencies(docs, sorted({w for n, _ in notices for w in read_notice(n)[0]}))
    labels = F.lit([label for _, label in notices])

    def scan(words: Column) -> Column:
        found = F.transform(
            _places(words, notices, frequencies),
            lambda f: F.struct(f["at"].alias("at"), f["notice"].alias("notice"), F.get(labels, f["notice"]).alias("label"), f["share"].alias("share")),
        )
        return F.struct(F.size(words).cast("long").alias("n_words"), found.alias("found"))

    return docs.select(*[F.col(f"`{c}`") for c in keep], let(plain_words(F.col("text")), scan).alias("licenses"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in every document under `root`.

    n_base, first_word, last_word and base_labels speak of the PHRASES alone,
    labels and score of the NOTICES too. The score is the share of words in
    place of the notice that fits best, 0 without any.
    """
    found = F.col("licenses.found")
    base = F.filter(found, lambda f: f["notice"] < len(PHRASES))

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda f: f["label"]))), ",")

    return find_licenses(table(spark, root, "documents"), PHRASES + NOTICES, ["doc_id"]).select(
        "doc_id",
        F.col("licenses.n_words").alias("n_words"),
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda f: f["at"])).alias("first_word"),
        F.array_max(F.transform(base, lambda f: f["at"])).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(found).alias("labels"),
        F.coalesce(F.array_max(F.transform(found, lambda f: f["share"])), F.lit(0.0)).alias("score"),
    )
