"""Read, write and index tokenized document files.

A folder contains ``code.json`` and the files ``tokens/part-*``, ordered by part number. Each file is a sequence of
records ``DOCUMENT <doc_id in decimal> TOKENS <encoded ids> END``, where ``END`` also represents ``end_id``.
Encoded tokens never contain a control byte, so files are splittable at any offset. This lets Spark's built-in text
writer and reader handle the records, with the standard commit protocol, on any file system.
"""

import json
import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    crc32,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    spark_partition_id,
    struct,
    xxhash64,
)

from tollmark.files import Folder
from tollmark.llm.support.tasks import (
    Columns,
    chunk_slices,
    map_batches,
    text_bytes,
    compute_text_columns,
)
from tollmark.llm.tokens.dense_code import DOCUMENT, END, TOKENS, DenseCode
from tollmark.llm.tokens.encoder import get_vocab_size_and_dtype, load_encoder
from tollmark.operators.running import RunningAggregate, with_running_aggregates
from tollmark.workspace import materialize, output_folder, working_data

_CODE_FILE = "code.json"


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def write_token_files(
    documents: DataFrame, tokenizer: str | Path, end_id: int, folder: str | None = None
) -> str:
    """Tokenize each ``text`` without truncation and write its token ids plus ``end_id``, in ascending ``doc_id`` order.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file readable by the driver. Token ids are ranked by corpus
    frequency. Returns the output folder, which defaults to a new one in the shared folder. It must not already
    contain token files, and ``code.json`` marks the write as complete.

    A null or empty text produces only ``end_id``. Rows are not deduplicated: rows sharing a ``doc_id`` are ordered
    by a hash of their encoded ids, and rows with a null ``doc_id`` sort last. Empty input produces a folder that
    reads back as empty. Other columns are ignored.
    """
    spark = documents.sparkSession
    folder = output_folder(spark, folder, "tokens")
    definition = Path(tokenizer).read_text(encoding="utf-8")
    vocab_size, dtype = get_vocab_size_and_dtype(definition)
    tokenize = partial(_tokenize, spark.sparkContext.broadcast(definition))
    with working_data():
        ids = compute_text_columns(spark, tokenize, "ids binary", text_bytes("text"))[
            "ids"
        ]
        tokenized = materialize(
            documents.select(col("doc_id").cast("long").alias("doc_id"), ids),
            compression="zstd",
        )
        code = DenseCode.fit(_count_ids(tokenized, dtype, vocab_size))
        encoded = compute_text_columns(
            spark, partial(_encode, code, dtype), "coded binary", col("ids")
        )["coded"]

        sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("coded")]
        doc_id_bytes = coalesce(col("doc_id").cast("string"), lit("")).cast("binary")
        record = concat(lit(DOCUMENT), doc_id_bytes, lit(TOKENS), "coded")
        # Duplicate rows are interchangeable, so the last sort key can act as a salt that spreads them across files.
        ordered = tokenized.select(
            "doc_id", encoded, spark_partition_id().alias("spread")
        ).orderBy(*sort_keys, "spread")
        ordered.select(record.cast("string")).write.text(
            f"{folder}/tokens", compression="none", lineSep=END.decode()
        )
    Folder(spark, folder).make_file(_CODE_FILE, code.to_json(end_id=end_id))
    return folder


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``doc_id``, ``ids`` (including ``end_id``) and ``place``, a sort key for file order.

    The ids are little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer(ids, "<u4")``.
    """
    code_json = Folder(spark, folder).read_file(_CODE_FILE)
    decode = partial(
        _decode, DenseCode.from_json(code_json), json.loads(code_json)["end_id"]
    )
    position = struct(
        regexp_extract("_metadata.file_name", r"part-(\d+)", 1)
        .cast("long")
        .alias("part"),
        regexp_extract("_metadata.file_name", r"-c(\d+)\.txt", 1)
        .cast("long")
        .alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("record"),
    )
    records = spark.read.text(f"{folder}/tokens", lineSep=END.decode()).select(
        "value", position.alias("place")
    )
    return records.select(
        *compute_text_columns(
            spark, decode, "doc_id long, ids binary", text_bytes("value")
        ).values(),
        "place",
    )


def index_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Build an index from the files alone: ``doc_id``, global token offset ``start``, ``n_tokens``, ``ids_crc32``."""
    records = read_token_files(spark, folder).select(
        "doc_id",
        "place",
        expr("length(ids) div 4").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )
    with_offsets = with_running_aggregates(
        materialize(records),
        [],
        ["place"],
        {"stop": RunningAggregate(F.sum, "n_tokens")},
    )
    return with_offsets.select(
        "doc_id",
        (col("stop") - col("n_tokens")).alias("start"),
        "n_tokens",
        "ids_crc32",
    )


def _tokenize(definition: Broadcast[str], texts: list[bytes]) -> Columns:
    return {"ids": list(map(load_encoder(definition.value), texts))}


def _count_ids(tokenized: DataFrame, dtype: np.dtype, vocab_size: int) -> np.ndarray:
    """Count the occurrences of each token id. Collects at most one row per vocabulary entry to the driver."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        batch_counts = np.zeros(vocab_size, np.int64)
        for row_slice in chunk_slices(pc.binary_length(batch["ids"]).to_numpy()):
            batch_counts += np.bincount(
                np.frombuffer(b"".join(batch["ids"][row_slice].to_pylist()), dtype),
                minlength=len(batch_counts),
            )
        yield {
            "id": np.flatnonzero(batch_counts),
            "count": batch_counts[batch_counts > 0],
        }

    partial_counts = map_batches(
        tokenized.select("ids"), count_batch, "id long, count long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _encode(code: DenseCode, dtype: np.dtype, sequences: list[bytes]) -> Columns:
    return {"coded": [code.encode(np.frombuffer(ids, dtype)) for ids in sequences]}


def _decode(code: DenseCode, end_id: int, records: list[bytes]) -> Columns:
    headers, separators, sequences = zip(
        *[record.partition(TOKENS) for record in records], strict=True
    )
    if not all(separators) or not all(
        header.startswith(DOCUMENT) for header in headers
    ):
        raise ValueError("A record of the token files lacks its control bytes.")
    ids, offsets = code.decode(list(sequences))
    end_id_bytes = end_id.to_bytes(4, "little")
    return {
        "doc_id": [int(header[1:]) if header[1:] else None for header in headers],
        "ids": [
            doc_tokens.tobytes() + end_id_bytes
            for doc_tokens in np.split(ids.astype("<u4"), offsets[1:-1])
        ],
    }
