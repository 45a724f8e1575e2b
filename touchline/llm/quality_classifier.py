"""Text quality classifier: a linear SVM over n-grams scaled by naive Bayes ratios.

A text is the set of its n-grams: words and word pairs, four-character patterns
of letters, capitals, digits and signs, and how much of it repeats. Each n-gram
weighs its log-count ratio between good and bad training texts, and a linear
hinge-loss model over these weights is fitted by dual coordinate descent. The
result is one weight per n-gram bucket, so scoring is one pass over the texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import table
from touchline.llm.word_hashes import mix, word_hashes

#: Most labelled texts that a model is fitted on, picked by hash; scoring has no bound.
TRAINING_ROWS = 12_000
WORD_BUCKETS, PATTERN_BUCKETS, REPEATS = 1 << 17, 1 << 16, 12
FEATURES = WORD_BUCKETS + PATTERN_BUCKETS + REPEATS
_SIGNS = b" \n!#*$%&|<>.,"


def _pattern_codes() -> np.ndarray:
    codes = np.full(256, 1, np.uint32)
    codes[48:58], codes[65:91] = 2, 3
    codes[[b for b in range(33, 127) if not chr(b).isalnum()]] = 0
    codes[list(_SIGNS)] = np.arange(4, 4 + len(_SIGNS)) % 16
    return codes


_PATTERN = _pattern_codes()


def text_features(text: str | None) -> np.ndarray:
    """Sorted distinct feature numbers of one text; null and empty texts have one."""
    words = word_hashes(text)
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    repeated = 1 - len(np.unique(pairs)) / max(1, len(pairs))
    found = [np.array([WORD_BUCKETS + PATTERN_BUCKETS + int(repeated * (REPEATS - 1))])]
    if len(words):
        found.append(np.unique(np.concatenate([words, pairs]) >> np.uint64(47)).astype(np.int64))
        codes = _PATTERN[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)]
        if len(codes) >= 4:
            seen = np.zeros(PATTERN_BUCKETS, bool)
            seen[(codes[:-3] << 12) | (codes[1:-2] << 8) | (codes[2:-1] << 4) | codes[3:]] = True
            found.append(WORD_BUCKETS + np.flatnonzero(seen))
    return np.sort(np.concatenate(found)).astype(np.int32)


def fit(texts: list[np.ndarray], good: np.ndarray, epochs: int = 12, cost: float = 1.0, smoothing: float = 1.0) -> np.ndarray:
    """Weights per feature and, last, the bias.

    Without texts of both classes every weight is zero, so all scores are 0.5.
    """
    if len(texts) == 0 or good.all() or not good.any():
        return np.zeros(FEATURES + 1)
    counts = [np.bincount(np.concatenate([t for t, g in zip(texts, good) if g == side]), minlength=FEATURES) + smoothing for side in (True, False)]
    ratios = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    values = [(ratios[t] / np.sqrt(len(t))).astype(np.float32) for t in texts]
    norms = np.array([v @ v + 1 for v in values])
    side = np.where(good, 1.0, -1.0)
    most = cost * len(good) / 2 / np.where(good, good.sum(), (~good).sum())
    weights, bias, alpha = np.zeros(FEATURES), 0.0, np.zeros(len(texts))
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(texts)):
            slope = side[i] * (weights[texts[i]] @ values[i] + bias) - 1
            new = min(max(alpha[i] - slope / norms[i], 0.0), most[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * side[i]
                weights[texts[i]] += step * values[i]
                bias += step
                alpha[i] = new
    return np.append(weights * ratios, bias)


def score(weights: np.ndarray, features: np.ndarray) -> float:
    """Between 0 and 1; higher means that a good text is likelier."""
    return float(1 / (1 + np.exp(-3 * (weights[features].sum() / np.sqrt(len(features)) + weights[-1]))))


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Fit on the columns `text` and `good` (boolean) of at most `rows` rows.

    Feature numbers travel as bytes, four for each; as lists of numbers they
    would take many times the memory.
    """

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t).tobytes() for t in texts], dtype=object)

    sample = labelled.where("good IS NOT NULL").select(features("text").alias("features"), "good").limit(rows).toPandas()
    return fit([np.frombuffer(f, np.int32) for f in sample["features"]], sample["good"].to_numpy(bool))


def quality_score(weights: np.ndarray, text: Column) -> Column:
    """Score of a text column under fitted weights."""
    slim = weights.astype(np.float32)

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([score(slim, text_features(t)) for t in texts], dtype=float)

    return scores(text)


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document under `root`, by a model fitted on two thirds of the labelled ones.

    The third whose document id has a CRC-32 of 1 modulo 3 is held out, to
    measure the model on. Null labels and ids teach nothing.
    """
    documents = table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = table(spark, root, "labels").where(~held_out).where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg((F.max("quality") > 0).alias("good"))
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    weights = train(documents.join(F.broadcast(sample), "doc_id"))
    value = quality_score(weights, F.col("text"))
    return documents.select("doc_id", held_out.alias("held_out"), value.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
