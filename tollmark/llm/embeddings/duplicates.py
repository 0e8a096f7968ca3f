"""Near-duplicate detection for embeddings, with search recall measured on every run."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from tollmark.llm.embeddings.proximity import normalize_rows
from tollmark.llm.embeddings.search import COUNT, LINK, GraphSettings, search_graph
from tollmark.llm.support.arrays import list_column_to_matrix
from tollmark.llm.support.tasks import Columns, map_batches
from tollmark.operators.graph import connected_components
from tollmark.operators.joins import skew_join
from tollmark.workspace import materialize

_MAX_ATTEMPTS = 3
_AUDIT_BLOCK_ROWS = 1_024
_AUDIT_EVERY = 100
_PROBES_IN_STEP = 4_096
# Recall is also measured separately for probes with at most this many distinct neighbours, since dense clusters are
# easy to find.
_SPARSE_DEGREE = 2
_MIN_SPARSE_PROBES = 200
_DEFAULT_SETTINGS = GraphSettings()


class LowRecallError(RuntimeError):
    """Raised when recall against brute force is still below the minimum after the last search attempt."""


def find_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    *,
    settings: GraphSettings = _DEFAULT_SETTINGS,
    min_recall: float = 0.95,
    audit_rows: int = 2_000,
) -> DataFrame:
    """Link rows that share a ``label`` and have an ``embedding`` cosine similarity of at least ``min_cosine``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows linked to it),
    ``component_id`` (the smallest id in its connected component), ``kept`` and the ``recall`` of the run.

    Every link is verified in double precision, but the search is approximate and may miss some. Recall is audited by
    comparing probe vectors with all other vectors by brute force. The probes are every ``vec_id`` divisible by 100
    plus a hash-based sample of about ``audit_rows`` more, covering at least 1% of the vectors. An estimate from too
    few links is unreliable, so the sample grows until it includes enough sparse probes or every vector. If overall or
    sparse recall is below ``min_recall``, the search is retried with more overlap and a wider beam.

    Rows with a null label, a null, empty or zero vector, or a null or non-finite vector element have no links.
    Vectors of different dimensions are never linked. Identical vectors are deduplicated before the search. Every row
    is counted regardless of its id, so duplicate rows link to each other; a row with a null id is kept only if all
    ids in its component are null. Empty input returns an empty result. Other columns are ignored.
    """
    rows = embeddings.select(
        "vec_id", "label", col("embedding").cast("array<double>").alias("vector")
    )
    rows = rows.withColumn("digest", when(_is_comparable(), _digest()))
    grouped = rows.filter("digest IS NOT NULL").groupBy("digest", "label", "vector")
    is_probe = (count_if(col("vec_id").try_cast("long") % _AUDIT_EVERY == 0) > 0).alias(
        "is_probe"
    )
    points = materialize(
        grouped.agg(
            count("*").alias("copies"), F.min("vec_id").alias("first_id"), is_probe
        ).withColumns(
            {
                "node": monotonically_increasing_id(),
                "lot": col("digest.low"),
                "shard": xxhash64("label", size("vector")),
            }
        )
    )
    for _ in range(_MAX_ATTEMPTS):
        results = search_graph(points, min_cosine, settings)
        counts = materialize(
            results.filter(col("says") == COUNT)
            .groupBy("node")
            .agg(F.sum("value").alias("found"))
        )
        if (
            recall := _estimate_recall(points, counts, min_cosine, audit_rows)
        ) >= min_recall:
            break
        settings = replace(
            settings, overlap=settings.overlap + 1, beam=2 * settings.beam
        )
    else:
        raise LowRecallError(
            f"The search found {recall:.1%} of the audited links. Try larger shards."
        )

    components = connected_components(
        results.filter(col("says") == LINK), "node", "value"
    )
    linked = points.join(counts, "node", "left").join(components, "node", "left")
    linked = linked.selectExpr(
        "digest",
        "first_id",
        "coalesce(found, 0) + copies - 1 AS n_links",
        "coalesce(component, node) AS component",
    )
    component_ids = linked.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    component_id = coalesce("component_id", "vec_id")
    return skew_join(
        rows, skew_join(linked, component_ids, ["component"]), ["digest"], "left"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
        lit(recall).alias("recall"),
    )


def _is_comparable() -> Column:
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    return col("label").isNotNull() & is_finite & exists("vector", lambda x: x != 0)


def _digest() -> Column:
    return struct(
        xxhash64("label", "vector").alias("low"),
        xxhash64("vector", "label").alias("high"),
    )


def _estimate_recall(
    points: DataFrame, counts: DataFrame, min_cosine: float, audit_rows: int
) -> float:
    """Return the lowest of the micro- and macro-averaged recalls over all probes and over sparse probes only."""
    num_points, num_id_probes = points.agg(count("*"), count_if("is_probe")).first()
    bucket = when(col("is_probe"), 0).otherwise(pmod(xxhash64("lot"), lit(num_points)))
    overall, sparse = _RecallStats(), _RecallStats()
    start = 0
    stop = max(audit_rows, num_points // _AUDIT_EVERY - num_id_probes, 1)
    while start < num_points and sparse.probes < _MIN_SPARSE_PROBES:
        probes = points.filter(bucket.between(start, stop - 1)).join(
            counts, "node", "left"
        )
        for found, links, degrees in _count_links_brute_force(
            points, probes, min_cosine
        ):
            overall.add(found, links)
            sparse.add(
                found[degrees <= _SPARSE_DEGREE], links[degrees <= _SPARSE_DEGREE]
            )
        start, stop = stop, 4 * (stop + num_id_probes)
    # If no probe has a link, the audit covered every vector and there was nothing to find, so recall is 1.
    return min(
        (stats.recall() for stats in (overall, sparse) if stats.probes), default=1.0
    )


@dataclass
class _RecallStats:
    """Running totals for computing recall over probes that have at least one link."""

    probes: int = 0
    found: int = 0
    links: int = 0
    shares: float = 0.0

    def add(self, found: np.ndarray, links: np.ndarray) -> None:
        self.probes += len(links)
        self.found += int(found.sum())
        self.links += int(links.sum())
        self.shares += float((found / links).sum())

    def recall(self) -> float:
        return min(self.found / self.links, self.shares / self.probes)


def _count_links_brute_force(
    points: DataFrame, probes: DataFrame, min_cosine: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of found link, true link and distinct neighbour counts for probes that have at least one link."""
    probes = materialize(
        probes.select(
            "node", "shard", "vector", coalesce("found", lit(0)).alias("found")
        )
    )
    rows = points.select("node", "shard", "vector", "copies")
    num_blocks = math.ceil(probes.count() / _PROBES_IN_STEP)
    for block_id in range(num_blocks):
        block = probes.filter(
            pmod(xxhash64("node"), lit(num_blocks)) == block_id
        ).toArrow()
        probes_bc = points.sparkSession.sparkContext.broadcast(block)
        counts = map_batches(
            rows,
            partial(_count_links, probes_bc, min_cosine),
            "probe long, links long, degree long",
        )
        counts = counts.groupBy("probe").sum("links", "degree").toArrow()
        probes_bc.destroy()
        probe_idx, links, degrees = (column.to_numpy() for column in counts.columns)
        yield block["found"].to_numpy()[probe_idx], links, degrees


def _count_links(
    probes: Broadcast[pa.Table], min_cosine: float, batch: pa.RecordBatch
) -> Iterator[Columns]:
    probe_shards = probes.value["shard"].to_numpy()
    shards = batch["shard"].to_numpy()
    links, degrees = np.zeros((2, len(probe_shards)), np.int64)
    for shard in np.intersect1d(probe_shards, shards):
        probe_idx = np.flatnonzero(probe_shards == shard)
        rows = batch.filter(shards == shard)
        nodes = probes.value["node"].to_numpy()[probe_idx, None]
        vectors = normalize_rows(
            list_column_to_matrix(
                probes.value["vector"].take(probe_idx).combine_chunks()
            )
        )
        for start in range(0, len(rows), _AUDIT_BLOCK_ROWS):
            block = rows[start : start + _AUDIT_BLOCK_ROWS]
            is_match = (
                vectors @ normalize_rows(list_column_to_matrix(block["vector"])).T
                >= min_cosine
            )
            is_match &= nodes != block["node"].to_numpy()
            matched_idx = np.flatnonzero(is_match.any(axis=1))
            links[probe_idx[matched_idx]] += (
                is_match[matched_idx] @ block["copies"].to_numpy()
            )
            degrees[probe_idx[matched_idx]] += is_match[matched_idx].sum(axis=1)
    yield {
        "probe": np.flatnonzero(links),
        "links": links[links > 0],
        "degree": degrees[links > 0],
    }
