"""Token counts under a unigram vocabulary, without writing the tokens out.

The best segmentation of a word builds on those of its beginnings. The distinct
words of a batch are therefore walked in order, as the paths of a trie: the
scores of a shared prefix are computed once, and only the last letter of a
whole word stores its token count. A text's count is the sum over its words.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import table

WORD_START = "▁"
#: Words whose counts a task remembers; beyond them it starts anew, which costs time only.
REMEMBERED = 1_000_000


def read_pieces(path: str) -> dict[str, float]:
    """Log-probability of each piece of a SentencePiece vocabulary, by Zipf's law from its rank.

    Vocabularies made by merging carry ranks instead of probabilities.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    ids.sort(key=lambda i: (-model.get_score(i), i))
    total = math.log(sum(1 / r for r in range(1, len(ids) + 1)))
    return {model.id_to_piece(i): -math.log(rank) - total for rank, i in enumerate(ids, 1)}


def count_tokens(words: Iterable[str], pieces: dict[str, float]) -> dict[str, int]:
    """Number of tokens of each word in its most probable segmentation.

    Letters without a piece are tokens of their own, at a low probability.
    Among equally probable segmentations the one with fewer tokens counts.
    """
    longest = max(map(len, pieces), default=1)
    unknown = min(pieces.values(), default=0.0) - 10
    counts, previous, best = {}, "", [(0.0, 0)]
    for word in sorted(set(words)):
        shared, limit = 0, min(len(word), len(previous))
        while shared < limit and word[shared] == previous[shared]:
            shared += 1
        del best[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            score, n = best[end - 1]
            top = (score + unknown, n - 1)  # token counts are negative, so that fewer tokens compare as more
            for start in range(max(0, end - longest), end):
                piece = pieces.get(word[start:end])
                if piece is not None:
                    score, n = best[start]
                    if score + piece >= top[0]:
                        top = max(top, (score + piece, n - 1))
            best.append(top)
        counts[word] = -best[-1][1]
        previous = word
    return counts


_vocabularies: dict[str, tuple[dict[str, float], dict[str, int]]] = {}


def token_counts(text: Column, vocabulary: str) -> Column:
    """Struct (n_words, n_tokens) of a text column; null and empty texts count zero.

    `vocabulary` is the path of a SentencePiece model that every executor can read.
    """

    @F.pandas_udf("n_words long, n_tokens long")
    def counts(texts: pd.Series) -> pd.DataFrame:
        if vocabulary not in _vocabularies:
            _vocabularies[vocabulary] = (read_pieces(vocabulary), {})
        pieces, known = _vocabularies[vocabulary]
        if len(known) > REMEMBERED:
            known.clear()
        split = [(t or "").split() for t in texts]
        new = {w for words in split for w in words} - known.keys()
        found = count_tokens([WORD_START + w for w in new], pieces)
        known.update((w[1:], n) for w, n in found.items())
        return pd.DataFrame({"n_words": [len(w) for w in split], "n_tokens": [sum(map(known.__getitem__, w)) for w in split]})

    return counts(text)


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Words and tokens of every document under `root`.

    `tokenizers` is the folder with the vocabulary files, by default TOKENIZER_DIR.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = table(spark, root, "documents")
    return documents.select("doc_id", token_counts(F.col("text"), path).alias("n")).select("doc_id", "n.*")
