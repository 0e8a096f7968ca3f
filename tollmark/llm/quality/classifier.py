"""Fits the quality model on a bounded sample and applies it to a whole corpus in one pass, without a shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    lit,
    log2,
    rint,
    signum,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tollmark.llm.quality.features import FEATURE_COUNT, SparseRows, featurize
from tollmark.llm.quality.machine import FactorizationMachine
from tollmark.llm.support.arrays import sizes_to_offsets, to_list_column
from tollmark.llm.support.tasks import Columns, text_bytes, compute_text_columns
from tollmark.operators.joins import semi_join
from tollmark.workspace import materialize


@dataclass(frozen=True)
class QualityModel:
    """Scores documents from ``text`` and the ``metadata`` columns. Created by ``fit_quality_model``.

    Each row is scored independently and in full, so duplicate rows get identical scores. A null text is treated as
    empty, and null metadata as a regular value. Other columns pass through and do not affect the score.
    """

    machine: FactorizationMachine
    metadata: tuple[str, ...]

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or overwrite ``score``, the probability that a document is of good quality."""
        return documents.withColumn("score", self._score(documents))

    def keep_good(self, documents: DataFrame, min_score: float) -> DataFrame:
        """Filter to documents that score at least ``min_score``, leaving their columns unchanged."""
        return documents.filter(self._score(documents) >= min_score)

    def _score(self, documents: DataFrame) -> Column:
        spark = documents.sparkSession
        batch_fn = partial(_score_batch, spark.sparkContext.broadcast(self.machine))
        metadata_hashes = _hash_metadata(documents, self.metadata)
        return compute_text_columns(
            spark, batch_fn, "score double", text_bytes("text"), metadata_hashes
        )["score"]


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    metadata: Sequence[str] = (),
    max_examples: int = 16_000,
    rank: int = 8,
    epochs: int = 3,
    seed: int = 0,
) -> QualityModel:
    """Train a model to predict ``labels.quality``, 0 or 1, from the documents joined on ``doc_id``.

    The training sample is the ``max_examples`` labelled documents with the lowest id hashes. Features, at most
    ``FEATURE_COUNT`` per document, are computed on the executors, so no text is collected to the driver. Numeric
    ``metadata`` columns are bucketed by order of magnitude, and the rest are treated as categorical.

    Null labels, null ids and labels without a matching document are ignored. Multiple labels for an id are averaged,
    and documents are deduplicated by id, keeping the text that sorts first. With no examples, every score is 0.5.
    """
    targets = (
        labels.filter(col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(avg("quality").alias("target"))
    )
    matched_targets = semi_join(targets, documents.select("doc_id"), ["doc_id"])
    sampled_targets = materialize(
        matched_targets.orderBy(xxhash64("doc_id", lit(seed)), "doc_id").limit(
            max_examples
        )
    )

    inputs = struct(
        text_bytes("text").alias("text"),
        _hash_metadata(documents, metadata).alias("metadata"),
    )
    sample = (
        documents.select("doc_id", inputs.alias("inputs"))
        .join(broadcast(sampled_targets), "doc_id")
        .groupBy("doc_id", "target")
        .agg(F.min("inputs").alias("inputs"))
    )
    schema = "features array<int>, values array<float>"
    feature_columns = compute_text_columns(
        documents.sparkSession,
        _featurize_batch,
        schema,
        col("inputs.text"),
        col("inputs.metadata"),
    )
    rows, targets = _to_sorted_training_data(
        sample.select("doc_id", "target", *feature_columns.values()).toArrow()
    )
    return QualityModel(
        FactorizationMachine.fit(rows, targets, FEATURE_COUNT, rank, epochs, seed),
        tuple(metadata),
    )


def _to_sorted_training_data(examples: pa.Table) -> tuple[SparseRows, np.ndarray]:
    """Return the features and targets in ``doc_id`` order, copying them only once.

    Sorting the table itself would allocate extra copies that Arrow's memory pool retains.
    """
    order = pc.sort_indices(examples["doc_id"]).to_pylist()
    features, values = (
        [examples[name][row].values.to_numpy() for row in order]
        for name in ("features", "values")
    )
    rows = SparseRows(
        np.concatenate([np.empty(0, np.int32), *features]),
        np.concatenate([np.empty(0, np.float32), *values]),
        sizes_to_offsets([len(row) for row in features]),
    )
    return rows, np.asarray(examples["target"])[order]


def _hash_metadata(documents: DataFrame, column_names: Sequence[str]) -> Column:
    hashes = []
    for name, field in zip(
        column_names, documents.select(*column_names).schema, strict=True
    ):
        value = col(name)
        if isinstance(field.dataType, NumericType):
            value = signum(value) * rint(log2(F.abs(value.cast("double")) + 1))
        hashes.append(xxhash64(lit(name), value))
    return array(*hashes).cast("array<long>")


def _featurize_batch(texts: list[bytes], metadata: list[list[int]]) -> Columns:
    rows = featurize(texts, metadata)
    return {
        "features": to_list_column(rows.features, rows.bounds),
        "values": to_list_column(rows.values, rows.bounds),
    }


def _score_batch(
    machine: Broadcast[FactorizationMachine],
    texts: list[bytes],
    metadata: list[list[int]],
) -> Columns:
    return {"score": machine.value.probabilities(featurize(texts, metadata))}
