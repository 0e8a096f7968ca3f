"""Corpus pipeline from raw documents to token files: filter by quality, deduplicate, decontaminate, mix and encode.

Each stage takes the Spark session, the previous stage's output, and the directory containing ``labels`` and
``benchmark``. All stages except the last preserve their input columns and values, including any extra columns.
Every stage processes texts without truncation, treats null text as empty, and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tollmark.llm.decontamination import decontaminate
from tollmark.llm.mixing import mix_sources
from tollmark.llm.near_duplicates.components import drop_near_duplicates
from tollmark.llm.queries import (
    MIN_QUALITY,
    MIX_BUDGET,
    SOURCE_WEIGHTS,
    read_corpus_table,
    train_quality_model,
    write_and_index_tokens,
)
from tollmark.workspace import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model.

    Duplicate rows are kept or dropped together. If there are no labels, all rows are kept.
    """
    return train_quality_model(docs, sf_dir).keep_good(docs, MIN_QUALITY)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest ID, per near-duplicate cluster (80% similarity on five-word shingles).

    Texts with no words are not clustered, and rows with a null ID are always kept.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Duplicate rows are kept or dropped together."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the source weights. Null counts as its own source."""
    return mix_sources(docs, SOURCE_WEIGHTS, MIX_BUDGET)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, to token files in the shared directory and return the file index."""
    return write_and_index_tokens(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
