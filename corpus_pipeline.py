"""Prepare a training corpus: filter, deduplicate, decontaminate, mask and pack documents.

Each stage takes the documents that the one before kept and returns them with
the same columns; the last one returns where each document lies in the packed
sequences.

The result of a stage must be written before the next stage is called with it:
each stage first removes the intermediate tables of the one before, so that a run
needs room for one stage at a time.

Documents may have any further columns, which the stages carry along, and nulls in
all of them. Null and empty texts and repeated rows are treated as each operator
says; the first stage drops texts without words. Of equal documents one stays. An
empty table stays empty.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import noting_folders, remove_folders, stored, table
from touchline.llm.decontamination import WINDOW, find_contamination, plain_words
from touchline.llm.near_duplicates import near_duplicates
from touchline.llm.packing import pack
from touchline.llm.personal_data import mask_personal_data
from touchline.llm.quality_rules import judge_quality


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: What the operators read themselves; other columns may have the names of their results.
READ = ("doc_id", "text", "n_chars")
_intermediate: list[str] = []


def stage(function: Stage) -> Stage:
    """A stage that clears up after the one before, and keeps the documents' own columns from clashing with its results."""

    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        remove_folders(spark, _intermediate)
        names = [c if c in READ else f"own_{i}" for i, c in enumerate(docs.columns)]
        with noting_folders(_intermediate):
            result = function(spark, docs.toDF(*names), sf_dir)
        return result.toDF(*docs.columns) if result.columns == names else result

    return run_stage


@stage
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return judge_quality(docs).where("quality.kept").select(*docs.columns)


@stage
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates."""
    return near_duplicates(docs, "doc_id").where("duplicates.first").select(*docs.columns)


@stage
def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item.

    Shorter items drop nothing: a document can hold "Yes, it is" without having it from a benchmark.
    """
    items = table(spark, sf_dir, "benchmark").where(F.size(plain_words(F.col("text"))) >= WINDOW)
    return find_contamination(docs, items).where("contamination.n_hit = 0").select(*docs.columns)


@stage
def mask_private_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a placeholder for every piece of personal data."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


@stage
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in sequences of 4096 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(docs, vocabulary, ["doc_id"]).select("doc_id", "packed.*")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_copies),
    ("personal data", mask_private_spans),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under `sf_dir`."""
    docs, written = table(spark, sf_dir, "documents"), []
    for name, function in STAGES:
        before, written = written, []
        result = function(spark, docs, sf_dir)
        with noting_folders(written):
            docs = stored(result, name.replace(" ", "-"))
        remove_folders(spark, before)
    remove_folders(spark, _intermediate)
    return docs
