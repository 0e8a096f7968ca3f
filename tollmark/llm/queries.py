"""Runs each corpus operator on a folder of tables with production settings and summarises the results per row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tollmark.llm.decontamination import find_contamination
from tollmark.llm.embeddings.duplicates import find_similar_vectors
from tollmark.llm.licenses.scan import scan_licenses
from tollmark.llm.licenses.templates import MENTION_TEMPLATES, TEMPLATES
from tollmark.llm.mixing import plan_mix
from tollmark.llm.near_duplicates.components import find_near_duplicates
from tollmark.llm.near_duplicates.minhash import MinHash
from tollmark.llm.personal_data.formats import FIXED_FORMAT_KINDS
from tollmark.llm.personal_data.scan import find_personal_data
from tollmark.llm.quality.classifier import QualityModel, fit_quality_model
from tollmark.llm.repeats.spans import find_repeats
from tollmark.llm.tokens.files import (
    index_token_files,
    tokenizer_path,
    write_token_files,
)

MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory of files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses detected in each document, with the highest match score as ``score``.

    ``n_base``, ``base_labels``, ``first_word`` and ``last_word`` cover only plain MIT, Apache and GNU license mentions.
    """
    scanned = scan_licenses(read_corpus_table(spark, folder, "documents"))
    mentions = F.filter(
        "licenses",
        lambda match: match.template.isin(
            [TEMPLATES.index(template) for template in MENTION_TEMPLATES]
        ),
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size(mentions).cast("long").alias("n_base"),
        array_min(mentions["start"]).alias("first_word"),
        array_max(mentions["start"]).alias("last_word"),
        _concat_distinct_labels(mentions["label"]).alias("base_labels"),
        _concat_distinct_labels(col("licenses.label")).alias("labels"),
        coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark, and a digest of the matched items."""
    documents, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, then read back each document's location, length and checksum."""
    return write_and_index_tokens(read_corpus_table(spark, folder, "documents"))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's personal data as ``kind:start:end``, with counts and a digest of fixed-format spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_fixed_spans(kind: str) -> Column:
        return (
            size(F.filter(fixed_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    spans = col("personal_data")
    fixed_spans = F.filter(spans, lambda span: span.is_fixed_format)
    return find_personal_data(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        *map(count_fixed_spans, FIXED_FORMAT_KINDS),
        sha2(format_spans(fixed_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and predicted label. Training excludes the 20% marked ``held_out``."""
    documents = read_corpus_table(spark, folder, "documents")
    scored = train_quality_model(documents, folder).score(documents)
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def build_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the words sampled per document for a mix of 150% of the corpus, cycling source weights 3, 1, 2."""
    documents = read_corpus_table(spark, folder, "documents")
    return plan_mix(documents, SOURCE_WEIGHTS, [MIX_BUDGET]).account(MIX_BUDGET)


def find_near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's links and cluster, linking same-label vectors with a cosine similarity of at least 0.93."""
    return find_similar_vectors(read_corpus_table(spark, folder, "embeddings"), 0.93)


def build_repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the bytes removed per document by 400-byte substring deduplication, and a digest of the remaining text."""
    deduplicated = find_repeats(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text"), 400
    )
    removed_bytes = aggregate(
        "repeats",
        lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return deduplicated.select(
        "doc_id",
        (length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def find_near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster, linking documents that share 80% of their two-word shingles."""
    return find_near_duplicates(
        read_corpus_table(spark, folder, "documents"), MinHash(shingle_words=2)
    )


def train_quality_model(documents: DataFrame, folder: str) -> QualityModel:
    """Train the production quality model on ``text`` and, if present, ``n_chars``, excluding held-out labels."""
    labels = read_corpus_table(documents.sparkSession, folder, "labels").filter(
        ~_is_held_out()
    )
    return fit_quality_model(
        documents,
        labels,
        metadata=[name for name in documents.columns if name == "n_chars"],
    )


def write_and_index_tokens(documents: DataFrame) -> DataFrame:
    """Write token files with the production tokenizer to a new subfolder of the shared folder, and index them."""
    return index_token_files(
        documents.sparkSession,
        write_token_files(documents, tokenizer_path(TOKENIZER_FILE), EOS_TOKEN_ID),
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _concat_distinct_labels(labels: Column) -> Column:
    return array_join(array_sort(array_distinct(labels)), ",")
