"""License notices, collocations and token alignment against plain versions, on made-up texts."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from touchline.llm import collocations, license_scan, token_alignment

ODD_TEXTS = [None, "", " \n ", "...", "x" * 100_000, "é 漢字 \x00 🤖", "a", "of the", "of the"]


def odd_rows(spark, texts):
    """Texts with null ids, repeated rows, and columns named like results."""
    rows = [(i if i % 3 else None, t, None if i % 4 else "xx", "a", "b", "c") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, licenses string, alignment string, n string")


def test_license_phrases_equal_looking_at_every_word(spark):
    rng = np.random.default_rng(5)
    parts = ["CC", "by", "general", "public", "License", "all", "rights", "reserved", "ccc", "é", "-", "."]
    texts = [" ".join(parts[i] for i in rng.integers(0, len(parts), 300)) for _ in range(30)] + ODD_TEXTS
    phrases = {tuple(n.strip("[]").split()): label for n, label in license_scan.PHRASES}
    expected = []
    for text in texts:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        expected.append((len(words), [(i, label) for i in range(len(words)) for p, label in phrases.items() if tuple(words[i : i + len(p)]) == p]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["licenses"] for r in license_scan.find_licenses(docs, license_scan.PHRASES).collect()}
    assert [(found[i]["n_words"], [(f["at"], f["label"]) for f in found[i]["found"]]) for i in range(len(texts))] == expected
    assert sum(len(places) for _, places in expected) > 20


def test_license_notices(spark):
    texts = {
        "Released under the MIT License.": ({"mit"}, 1.0),
        "It is licensed under Apache License, Version 2.0": ({"apache-2.0"}, 5 / 8),  # the words before the key phrases differ
        "Licensed under the Apache License, version 3": (set(), 0),
        "GNU Lesser General Public License": ({"lgpl", "gpl"}, 1.0),
        "a license to be apache, under version 2": (set(), 0),
        "Licensed under CC BY-SA 4.0": ({"cc-by", "cc-by-sa"}, 1.0),
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in license_scan.find_licenses(docs, license_scan.PHRASES + license_scan.NOTICES).collect():
        labels, share = texts[r["text"]]
        assert {f["label"] for f in r["licenses"]["found"]} == labels, r
        assert max([f["share"] for f in r["licenses"]["found"]], default=0) == pytest.approx(share), r


def test_licenses_of_odd_rows(spark):
    docs = odd_rows(spark, ODD_TEXTS)
    found = license_scan.find_licenses(docs, license_scan.PHRASES)
    assert found.columns == ["doc_id", "text", "lang", "alignment", "n", "licenses"]
    assert found.where("size(licenses.found) = 0").count() == len(ODD_TEXTS)
    assert license_scan.find_licenses(docs.limit(0), license_scan.PHRASES).count() == 0


def plain_collocations(docs, least):
    """Every phrase counted in a dictionary."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    rows = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p) and a >= count[p[i:j]]}
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * totals[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                rows.append((lang, " ".join(p), a, count[p[:k]], count[p[k:]], totals[lang], score))
    return sorted(rows)


def test_long_texts_are_cut_where_a_piece_ends():
    import pyarrow as pa

    texts = pa.array(["Some words. " * 100, None, "x" * 500, "", "end"])
    blocks = list(collocations._text_blocks(texts, 64))
    assert b"".join(blocks).replace(b"\n", b"") == (b"some words. " * 100 + b"x" * 500 + b"end")
    assert all(b.endswith(b".") for b in blocks[:10]) and max(map(len, blocks)) < 600


@pytest.fixture(scope="module")
def tokenizer_files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


def test_alignment_of_odd_rows(spark, tokenizer_files):
    docs = odd_rows(spark, ODD_TEXTS)
    found = token_alignment.align_tokenizers(docs, *tokenizer_files)
    assert found.columns == ["doc_id", "text", "lang", "licenses", "n", "alignment"]
    assert sorted(tuple(r) for r in found.select("text", F.col("alignment.n_a") > 0).fillna("").distinct().collect()) == sorted(
        (t or "", bool(t)) for t in set(ODD_TEXTS) - {None}
    )
    assert token_alignment.align_tokenizers(docs.limit(0), *tokenizer_files).count() == 0
