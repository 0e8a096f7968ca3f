"""Exact substring deduplication using a sharded suffix array.

A window is the first ``min_bytes`` of a suffix, and its anchor (minimizer) is the smallest rolling hash inside it.
Equal windows have equal anchors. A segment is a run of consecutive windows with the same anchor. The steps are:

1. List the segments in one pass, without their text. A segment with a unique anchor cannot contain a repeat.
2. Shuffle the text of the other segments by anchor. Each shard is highly repetitive, which suits prefix-free parsing.
3. Sort each shard's suffixes so equal windows are adjacent. Matching compares bytes; hashes only partition the data.
4. Salt skewed anchors across several shards. Each shard emits its distinct windows, re-anchored by a hash of the
   whole window, and those go through the same steps.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    pmod,
    struct,
    when,
    xxhash64,
)

from tollmark.llm.repeats.prefix_free import PrefixFreeParse
from tollmark.llm.repeats.strings import rolling_hashes, sliding_minima
from tollmark.llm.support.arrays import (
    SPANS_TYPE,
    sizes_to_offsets,
    remove_spans,
    merge_spans,
    expand_ranges,
    spans_to_arrays,
    spans_to_rows,
)
from tollmark.llm.support.joins import (
    bloom_filter_join,
    unpack_row_struct,
    pack_row_struct,
)
from tollmark.llm.support.tasks import (
    Columns,
    chunk_slices,
    map_batches,
    map_groups,
    text_bytes,
    compute_text_columns,
)
from tollmark.operators.joins import skew_join, union_by_name
from tollmark.workspace import materialize

_POSITION_SCHEMA = "document struct<doc_id: long, digest: long>, start long"
# Before sorting, ``is_repeated`` means the segment's anchor is known to repeat. After sorting, it means its bytes do.
_SEGMENT_SCHEMA = f"{_POSITION_SCHEMA}, size int, anchor long, is_repeated boolean"
_PIECE_BYTES = 1 << 17
_MAX_WINDOWS_PER_SEGMENT = 1 << 12
_SORT_BATCH_BYTES = 1 << 20


def find_repeats(
    documents: DataFrame, min_bytes: int = 400, *, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Find substrings of ``text``, at least ``min_bytes`` UTF-8 bytes long, that occur more than once in the corpus.

    Adds ``repeats``, the maximal byte ranges they cover, and ``kept``, the remaining bytes. All occurrences count,
    including those that overlap or lie in the same document. Matches never cross documents. A task sorts about
    ``shard_bytes`` of one anchor's text at a time; this setting does not affect the result.

    Null text is treated as empty, and text shorter than ``min_bytes`` has no repeats. Every row is a separate document
    regardless of ``doc_id``, so duplicate rows match each other. Empty input gives an empty result. Other columns
    pass through; existing ``repeats`` and ``kept`` columns are replaced.
    """
    if not 2 <= min_bytes <= shard_bytes // 4:
        raise ValueError(
            "min_bytes must be 2 or more, and a shard must hold at least four times as much."
        )
    texts = documents.select(
        _document_key().alias("document"), text_bytes("text").alias("text")
    )
    segments = materialize(
        map_batches(texts, partial(_generate_segments, min_bytes), _SEGMENT_SCHEMA),
        compression="zstd",
    )
    repeat_dfs = []
    while not repeat_dfs or not segments.isEmpty():
        shards = _fetch_shared_segments(texts, segments, shard_bytes)
        # The first pass already matched duplicate rows. Deduplicate afterwards, or each would emit the same window.
        shards = shards.distinct() if repeat_dfs else shards
        process_shard = partial(_find_shard_repeats, min_bytes)
        results = materialize(
            map_groups(
                shards,
                ["anchor", "part"],
                process_shard,
                _SEGMENT_SCHEMA,
                _SORT_BATCH_BYTES,
            )
        )
        repeat_dfs.append(results.filter("is_repeated"))
        segments = results.filter("NOT is_repeated")

    span = struct("start", (col("start") + col("size")).alias("end"))
    spans = materialize(
        union_by_name(*repeat_dfs)
        .groupBy("document")
        .agg(collect_set(span).alias("spans"))
    )
    joined_df = bloom_filter_join(
        pack_row_struct(documents, document=_document_key()),
        spans,
        ["document"],
        "left",
    )
    schema_ddl = f"repeats {SPANS_TYPE}, kept binary"
    return unpack_row_struct(
        joined_df,
        compute_text_columns(
            documents.sparkSession,
            _remove_repeated_spans,
            schema_ddl,
            text_bytes("row.text"),
            col("spans"),
        ),
    )


def remove_repeats(
    documents: DataFrame, min_bytes: int = 400, **options: int
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, along with any partial UTF-8 characters left behind.

    The columns are unchanged, and null text stays null.
    """
    repeats_df = find_repeats(
        pack_row_struct(documents, doc_id=col("doc_id"), text=col("text")),
        min_bytes,
        **options,
    )
    cleaned_text = compute_text_columns(
        documents.sparkSession, _drop_partial_characters, "rest string", col("kept")
    )["rest"]
    return unpack_row_struct(
        repeats_df, {"text": when(col("text").isNotNull(), cleaned_text)}
    )


def _document_key() -> Column:
    """Build a join key that distinguishes documents even when ids are null or duplicated."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("digest")
    )


def _fetch_shared_segments(
    texts: DataFrame, segments: DataFrame, shard_bytes: int
) -> DataFrame:
    """Fetch the text of each segment whose anchor repeats. ``part`` is the salt for skewed anchors, otherwise -1."""
    anchor_stats = segments.groupBy("anchor").agg(
        ceil(F.sum("size") / shard_bytes).alias("parts"),
        (F.max("is_repeated") | (count("*") > 1)).alias("recurs"),
    )
    salt = when(
        col("parts") > 1, pmod(xxhash64("document", "start"), col("parts"))
    ).otherwise(-1)
    candidates = (
        skew_join(segments, anchor_stats.filter("recurs"), ["anchor"])
        .groupBy("document")
        .agg(
            collect_set(struct("start", "size", "anchor", salt.alias("part"))).alias(
                "segments"
            )
        )
    )
    joined_df = bloom_filter_join(texts, materialize(candidates), ["document"])
    return map_batches(
        joined_df,
        _slice_segments,
        f"{_POSITION_SCHEMA}, anchor long, part long, text binary",
    )


def _generate_segments(min_bytes: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    """Group consecutive windows by anchor. Long texts are split into pieces that overlap so no window is lost."""
    ngram_bytes = -(-min_bytes // 4)
    window_counts = np.maximum(
        pc.binary_length(batch["text"]).to_numpy().astype(np.int64) - min_bytes + 1, 0
    )
    row_idx, offsets, counts = _split_ranges(
        np.zeros_like(window_counts), window_counts, _PIECE_BYTES
    )
    sizes = counts + min_bytes - 1
    texts = batch["text"]
    segments = []
    for chunk in chunk_slices(sizes, _PIECE_BYTES):
        pieces = zip(
            row_idx[chunk].tolist(),
            offsets[chunk].tolist(),
            sizes[chunk].tolist(),
            strict=True,
        )
        hashes = rolling_hashes(
            b"".join(
                texts[row].as_buffer().slice(offset, size)
                for row, offset, size in pieces
            ),
            ngram_bytes,
        )
        minima = sliding_minima(hashes, min_bytes - ngram_bytes + 1)

        piece_starts = sizes_to_offsets(sizes[chunk])[:-1]
        stops = piece_starts + counts[chunk]
        bounds = np.sort(
            np.concatenate(
                [np.flatnonzero(minima[1:] != minima[:-1]) + 1, piece_starts, stops]
            )
        )
        piece_idx = np.searchsorted(piece_starts, bounds[:-1], side="right") - 1
        run_idx, starts, lengths = _split_ranges(
            bounds[:-1],
            np.diff(bounds) * (bounds[:-1] < stops[piece_idx]),
            _MAX_WINDOWS_PER_SEGMENT,
        )
        anchors = minima[starts]
        piece_idx = piece_idx[run_idx]

        low_hashes = np.sort(hashes[hashes <= anchors.max()])
        is_repeated = (
            np.searchsorted(low_hashes, anchors, side="right")
            - np.searchsorted(low_hashes, anchors)
            > 1
        )
        starts += (offsets[chunk] - piece_starts)[piece_idx]
        segments.append(
            (
                row_idx[chunk][piece_idx],
                starts,
                lengths + min_bytes - 1,
                anchors,
                is_repeated,
            )
        )
    if segments:
        yield _segment_columns(batch, *map(np.concatenate, zip(*segments, strict=True)))


def _slice_segments(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Extract each candidate segment's text. Keep at most two copies of a row, which is enough to detect a repeat."""
    counts, keep_mask = Counter(), []
    for document in batch["document"].to_pylist():
        counts[key := tuple(document.values())] += 1
        keep_mask.append(counts[key] <= 2)
    for chunk in chunk_slices(pc.binary_length(batch["text"]).to_numpy()):
        filtered = batch[chunk].filter(keep_mask[chunk])
        texts, row_idx = filtered["text"].to_pylist(), pc.list_parent_indices(
            filtered["segments"]
        )
        starts, sizes, anchors, salts = filtered["segments"].flatten().flatten()
        locations = zip(
            row_idx.to_pylist(), starts.to_pylist(), sizes.to_pylist(), strict=True
        )
        segment_texts = [
            texts[row][start : start + size] for row, start, size in locations
        ]
        documents = filtered["document"].take(row_idx)
        yield {
            "document": documents,
            "start": starts,
            "anchor": anchors,
            "part": salts,
            "text": segment_texts,
        }


def _find_shard_repeats(min_bytes: int, shard: pa.RecordBatch) -> Columns:
    """Return the spans repeated within the shard and the windows that still need a cross-shard comparison."""
    parse = PrefixFreeParse(shard["text"].to_pylist())
    windows = expand_ranges(
        parse.text_bounds[:-1], np.diff(parse.text_bounds) - min_bytes + 1
    )
    order, ties = parse.sort_suffixes(windows, min_bytes)
    repeated = np.sort(windows[order[ties | np.append(ties[1:], False)]])
    starts, ends = merge_spans(repeated, repeated + 1)

    pending = np.zeros(0, np.int64)
    anchors = np.zeros(0, np.uint64)
    if (is_salted := shard["part"].to_numpy() >= 0).any():
        distinct = np.sort(windows[order[~ties]])
        pending = distinct[np.repeat(is_salted, np.diff(parse.text_bounds))[distinct]]
        anchors = rolling_hashes(parse.data, min_bytes)[pending]

    positions = np.append(starts, pending)
    row_idx = np.searchsorted(parse.text_bounds, positions, side="right") - 1
    return _segment_columns(
        shard,
        row_idx,
        positions - parse.text_bounds[row_idx] + shard["start"].to_numpy()[row_idx],
        np.append(ends - starts - 1, np.zeros_like(pending)) + min_bytes,
        np.append(np.zeros(len(starts), np.uint64), anchors),
        np.arange(len(positions)) < len(starts),
    )


def _segment_columns(
    batch: pa.RecordBatch,
    row_idx: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    anchors: np.ndarray,
    is_repeated: np.ndarray,
) -> Columns:
    return {
        "document": batch["document"].take(row_idx),
        "start": starts,
        "size": sizes.astype(np.int32),
        "anchor": anchors.view(np.int64),
        "is_repeated": is_repeated,
    }


def _split_ranges(
    starts: np.ndarray, lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges into non-empty parts of at most ``max_length``. Return each part's range index, start and length."""
    part_counts = -(-lengths // max_length)
    range_idx = np.repeat(np.arange(len(starts)), part_counts)
    offsets = expand_ranges(0, part_counts) * max_length
    return (
        range_idx,
        starts[range_idx] + offsets,
        np.minimum(lengths[range_idx] - offsets, max_length),
    )


def _remove_repeated_spans(
    texts: list[bytes], spans: list[list[dict[str, int]] | None]
) -> Columns:
    merged = [
        merge_spans(*spans_to_arrays(doc_spans)) if doc_spans else None
        for doc_spans in spans
    ]
    return {
        "repeats": [
            spans_to_rows(*doc_spans) if doc_spans else [] for doc_spans in merged
        ],
        "kept": [
            remove_spans(text, *doc_spans) if doc_spans else text
            for text, doc_spans in zip(texts, merged, strict=True)
        ],
    }


def _drop_partial_characters(texts: list[bytes]) -> Columns:
    return {"rest": [text.decode(errors="ignore") for text in texts]}
