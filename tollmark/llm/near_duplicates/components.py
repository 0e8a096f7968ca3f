"""Find connected components of near duplicates without materializing all pairs in a cluster.

1. Sketch all texts in one pass. Link documents with identical shingle sets and continue with one representative.
2. Select documents that share an LSH bucket as candidates. Only candidate texts are shuffled.
3. Compare each candidate with the most central member of its buckets. This resolves most clusters in linear time.
4. In buckets that are not yet fully connected, use signatures to find likely matches among the remaining pairs.
5. Verify the likely matches against their full shingle sets.

Bucket size is not capped, so every pair that shares a band is connected, rejected by exact comparison or estimated
to be far below the threshold.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    to_json,
    xxhash64,
)

from tollmark.llm.near_duplicates.minhash import SKETCH_FIELDS, MinHash
from tollmark.llm.near_duplicates.tiles import assign_tiles, link_in_tiles
from tollmark.llm.support.joins import (
    bloom_filter_join,
    unpack_row_struct,
    pack_row_struct,
)
from tollmark.llm.support.tasks import text_bytes, compute_text_columns
from tollmark.operators.graph import connected_components
from tollmark.operators.joins import skew_join, union_by_name
from tollmark.workspace import materialize

# Per-document block weight on top of the shingle count. It bounds the number of short documents in a tile.
_ROW_OVERHEAD_WEIGHT = 256
_TEXT_KEY = ["doc_id", "digest"]
_DEFAULT_MINHASH = MinHash()


def find_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = _DEFAULT_MINHASH,
    *,
    block_shingles: int = 1 << 18,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest ID) and ``kept`` for each row.

    Each task compares two blocks of about ``block_shingles`` shingles at a time; this does not affect the result.

    Null or empty texts have no shingles and no links. Rows sharing a ``doc_id`` are treated as one document with the
    links of all its texts, but each still produces an output row. Rows with a null ID have no links, get a null
    component and are kept. Empty input produces an empty result. Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(
        col("doc_id").cast("long").alias("doc_id"), text_bytes("text").alias("text")
    )
    texts = texts.withColumn("digest", xxhash64("text"))
    sketch_columns = compute_text_columns(
        spark, minhash.sketches, SKETCH_FIELDS, col("text")
    )
    sketches = materialize(texts.select(*_TEXT_KEY, *sketch_columns.values()))
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")

    exact_links = materialize(_link_identical_shingle_sets(valid_sketches))
    candidates = materialize(
        _find_bucket_candidates(
            bloom_filter_join(valid_sketches, exact_links, _TEXT_KEY, "left_anti")
        )
    )
    candidate_texts = bloom_filter_join(texts, candidates, _TEXT_KEY).select(
        "doc_id", "signature", "text"
    )
    has_duplicate_rows = not candidates.filter("is_repeated").isEmpty()
    candidate_texts = materialize(
        candidate_texts.distinct() if has_duplicate_rows else candidate_texts,
        compression="zstd",
    )

    def find_verified_links(members: DataFrame) -> DataFrame:
        tiles = assign_tiles(
            members.withColumn("weight", col("n_shingles") + _ROW_OVERHEAD_WEIGHT),
            block_shingles,
        )
        return materialize(
            link_in_tiles(
                bloom_filter_join(candidate_texts, materialize(tiles), ["doc_id"]),
                minhash,
            )
        )

    pivot_links = find_verified_links(materialize(_group_by_pivot(candidates)))
    links = [exact_links.select("doc_id", "root"), pivot_links]
    unresolved_groups = materialize(
        _find_unresolved_groups(candidates, pivot_links, minhash, block_shingles)
    )
    if not unresolved_groups.isEmpty():
        links.append(find_verified_links(unresolved_groups))

    components = connected_components(
        union_by_name(*links), "doc_id", "root"
    ).withColumnRenamed("node", "doc_id")
    return skew_join(sketches, components, ["doc_id"], "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component", "doc_id").alias("component_id"),
        col("component").isNull().alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = _DEFAULT_MINHASH, **options: int
) -> DataFrame:
    """Keep the row with the smallest ID in each component, breaking ties by the text that sorts first.

    All columns are preserved, and rows with a null ID are always kept. See ``find_near_duplicates``.
    """
    components = find_near_duplicates(documents, minhash, **options).filter(
        "doc_id IS NOT NULL"
    )
    affected_ids = materialize(
        components.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    packed_df = pack_row_struct(documents, doc_id=col("doc_id").cast("long"))
    deduplicated_df = bloom_filter_join(
        packed_df, affected_ids, ["doc_id"], "left_anti"
    )
    if not (duplicate_ids := affected_ids.filter("kept")).isEmpty():
        first_row = min_by("row", struct("row.text", to_json("row"))).alias("row")
        deduplicated_df = union_by_name(
            deduplicated_df,
            bloom_filter_join(packed_df, duplicate_ids, ["doc_id"], "left_semi")
            .groupBy("doc_id")
            .agg(first_row),
        )
    return unpack_row_struct(deduplicated_df)


def _link_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    roots = sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("root"), F.max("doc_id").alias("last")
    )
    linked = skew_join(sketches, roots.filter("root < last"), ["fingerprint"])
    return linked.filter("doc_id != root").select(*_TEXT_KEY, "root")


def _find_bucket_candidates(sketches: DataFrame) -> DataFrame:
    """Return documents that share LSH buckets, with those ``buckets`` and their total size as ``centrality``."""
    entries = sketches.select(*_TEXT_KEY, explode("buckets").alias("bucket"))
    shared_buckets = materialize(entries.groupBy("bucket").count().filter("count > 1"))
    buckets = collect_set("bucket")
    memberships = (
        bloom_filter_join(entries, shared_buckets, ["bucket"])
        .groupBy(*_TEXT_KEY)
        .agg(
            buckets.alias("buckets"),
            F.sum("count").alias("centrality"),
            (count("*") > size(buckets)).alias("is_repeated"),
        )
    )
    return (
        sketches.select(*_TEXT_KEY, "n_shingles", "signature")
        .dropDuplicates(_TEXT_KEY)
        .join(memberships, _TEXT_KEY)
    )


def _group_by_pivot(candidates: DataFrame) -> DataFrame:
    """Group each candidate with its pivot: the other document that is most often the most central in its buckets."""
    candidate_struct = struct("centrality", "doc_id", "n_shingles")
    entries = candidates.select(
        candidate_struct.alias("own"), explode("buckets").alias("bucket")
    )
    pivots = entries.groupBy("bucket").agg(F.max("own").alias("pivot"))
    votes = (
        skew_join(entries, pivots, ["bucket"])
        .filter("own.doc_id != pivot.doc_id")
        .groupBy("own", "pivot")
        .count()
    )
    assignments = votes.groupBy("own").agg(
        F.max(struct("count", "pivot"))["pivot"].alias("pivot")
    )
    endpoints = assignments.select(
        "pivot", posexplode(array("pivot", "own")).alias("kind", "member")
    )
    return endpoints.selectExpr(
        "pivot.doc_id AS group",
        "kind",
        "member.doc_id",
        "member.doc_id AS label",
        "member.n_shingles",
    ).distinct()


def _find_unresolved_groups(
    candidates: DataFrame, links: DataFrame, minhash: MinHash, block_weight: int
) -> DataFrame:
    """Return groups covering all pairs that share a bucket and are estimated to be similar but not yet connected."""
    roots = links.groupBy("doc_id").agg(F.min("root").alias("root"))
    labelled = skew_join(candidates, roots, ["doc_id"], "left").withColumn(
        "label", coalesce("root", "doc_id")
    )
    labelled = materialize(labelled.withColumn("kind", col("label")))
    entries = labelled.select(
        "doc_id", "label", "kind", explode("buckets").alias("group")
    )
    tiles = assign_tiles(
        entries.withColumn("weight", lit(_ROW_OVERHEAD_WEIGHT)), block_weight
    )
    estimated_links = link_in_tiles(
        skew_join(tiles, labelled.select("doc_id", "signature"), ["doc_id"]), minhash
    )
    components = connected_components(estimated_links, "doc_id", "root")
    members = components.select(
        col("component").alias("group"),
        explode(array("node", "component")).alias("doc_id"),
    )
    return members.distinct().join(
        labelled.select("doc_id", "label", "kind", "n_shingles"), "doc_id"
    )
