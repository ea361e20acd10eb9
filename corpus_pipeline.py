"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps,
with the columns they came with; the last returns token ids. ``run`` writes
each stage's result as Parquet under ``spark.checkpoint.dir`` and reads it
again, so a lost executor repeats no earlier stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfeatures.config import new_run_dir
from streamfeatures.llm import personal_data, phrase_index, quality_thresholds, sentencepiece_text, simhash
from streamfeatures.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the base rules or the learned cutoffs reject."""
    return quality_thresholds.good_documents(docs, quality_thresholds.read_quality_labels(spark, data_dir))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id."""
    return simhash.without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a twentieth or more."""
    matches = phrase_index.phrase_matches(docs, read_table(spark, data_dir, "benchmark"))
    hit = phrase_index.covered_words(F.col("found"))
    return matches.where(~phrase_index.is_contaminated(F.col("n_words"), hit)).select("row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind; n_chars follows the new text."""
    return personal_data.redact_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with its id, language and source."""
    ids = sentencepiece_text.encode(F.col("text"), sentencepiece_text.read_model())
    return docs.select("doc_id", "lang", "source", ids.alias("token_ids"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", redact_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
