"""Detect and remove benchmark contamination in training documents.

Benchmark items are split into sliding windows (n-grams) of normalised words, which are broadcast as a hash index.
Each task hashes every window of its documents, probes the index, and verifies each candidate match against the
actual words. The corpus is not shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    greatest,
    lit,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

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
    text_bytes,
    compute_text_columns,
)
from tollmark.llm.support.words import (
    ALPHANUMERIC_TRANSLATION,
    WordBatch,
    split_words,
    ngram_hashes,
)
from tollmark.operators.joins import union_by_name
from tollmark.workspace import materialize

_CONTAMINATION_FIELDS = (
    f"n_words long, n_hit long, items array<string>, hit_spans {SPANS_TYPE}"
)
_WINDOW_OVERHEAD_BYTES = 64
_HITS_PER_CHECK = 1 << 15


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    min_hit_percent: int = 5,
    max_index_bytes: int = 64 << 20,
) -> DataFrame:
    """Annotate each document with the overlap between its ``text`` and the ``benchmark`` items (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window is
    ``window_words`` consecutive words of an item, or all words of a shorter item. The new columns are ``n_words``;
    ``n_hit``, the number of words covered by a matching window; ``hit_spans``, their byte ranges; ``items``, the
    sorted ids of the matched items, as strings; and ``contaminated``, true if there is at least one match and matched
    words make up at least ``min_hit_percent`` of the document's words.

    Each broadcast is limited to roughly ``max_index_bytes``. A larger benchmark is sharded, the corpus is scanned
    once per shard, and the matches are merged to give the same result.

    Null and empty texts have no words, in either input, and an empty benchmark matches nothing. An item with a null
    id still matches but is omitted from ``items``; duplicate items count once. Duplicate documents get identical
    results. Other columns pass through; existing columns with the same names as the new ones are overwritten.
    """
    spark = documents.sparkSession
    items = benchmark.select(
        col("item_id").cast("string"), text_bytes("text").alias("text")
    )
    raw_windows = map_batches(
        items, partial(_extract_windows, window_words), "item_id string, wording binary"
    )
    windows = materialize(raw_windows.distinct())
    index_bytes = (
        windows.agg(F.sum(F.length("wording") + _WINDOW_OVERHEAD_BYTES)).first()[0] or 0
    )
    num_shards = index_bytes // max_index_bytes + 1

    def scan_shard(shard: int, earlier: Column) -> dict[str, Column]:
        index = _WindowIndex(
            windows.filter(
                pmod(xxhash64("wording", "item_id"), num_shards) == shard
            ).toArrow()
        )
        scan_fn = partial(_scan_texts, spark.sparkContext.broadcast(index))
        return compute_text_columns(
            spark, scan_fn, _CONTAMINATION_FIELDS, text_bytes("row.text"), earlier
        )

    packed = pack_row_struct(documents, digest=unhex(sha2(text_bytes("text"), 256)))
    earlier = lit(None).cast(f"struct<items: array<string>, hit_spans: {SPANS_TYPE}>")
    if num_shards > 1:
        shard_hits = [
            packed.select("digest", *scan_shard(shard, earlier).values())
            for shard in range(1, num_shards)
        ]
        distinct_hits = (
            union_by_name(*[materialize(df) for df in shard_hits])
            .filter("n_hit > 0")
            .distinct()
        )
        merged_hits = struct(
            *[
                flatten(collect_list(name)).alias(name)
                for name in ("items", "hit_spans")
            ]
        )
        hits_by_digest = materialize(
            distinct_hits.groupBy("digest").agg(merged_hits.alias("earlier"))
        )
        packed, earlier = bloom_filter_join(
            packed, hits_by_digest, ["digest"], "left"
        ), col("earlier")
    result_cols = scan_shard(0, earlier)
    # The lower bound of 1 ensures that at least one match is required.
    is_contaminated = 100 * result_cols["n_hit"] >= greatest(
        min_hit_percent * result_cols["n_words"], lit(1)
    )
    return unpack_row_struct(packed, result_cols | {"contaminated": is_contaminated})


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    remove: Literal["documents", "spans"] = "documents",
    **options: int,
) -> DataFrame:
    """Drop contaminated documents, or keep all documents and remove every matched span from their text.

    The columns are preserved, and texts without matches, including nulls, are unchanged. See
    ``find_contamination`` for the options and edge cases.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    annotated = find_contamination(
        pack_row_struct(documents, text=col("text")), benchmark, **options
    )
    if remove == "documents":
        return unpack_row_struct(annotated.filter(~col("contaminated")))
    cleaned = compute_text_columns(
        documents.sparkSession,
        _remove_hit_spans,
        "rest binary",
        text_bytes("text"),
        col("hit_spans"),
    )
    return unpack_row_struct(
        annotated,
        {"text": when(col("text").isNotNull(), cleaned["rest"].cast("string"))},
    )


class _WindowIndex:
    """Index of distinct windows to item ids. A hash prefix bitmap filters most lookups before the binary search."""

    def __init__(self, windows: pa.Table):
        grouped = windows.group_by("wording").aggregate([("item_id", "list")])
        ngrams = grouped["wording"].combine_chunks()
        hashes = np.zeros(len(ngrams), np.uint64)
        self._lengths = set()
        for chunk in chunk_slices(pc.binary_length(ngrams).to_numpy()):
            words = WordBatch(ngrams[chunk].to_pylist(), ALPHANUMERIC_TRANSLATION)
            self._lengths.update(np.unique(words.counts).tolist())
            for length, hashes_by_start in ngram_hashes(
                words.hashes(), words.counts.max()
            ):
                row_indices = np.flatnonzero(words.counts == length)
                hashes[chunk.start + row_indices] = hashes_by_start[
                    words.bounds[row_indices]
                ]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._wordings = ngrams.take(order)
        self._items = grouped["item_id_list"].combine_chunks().take(order)
        self._shift = 60 - max(len(hashes), 1 << 14).bit_length()
        self._has_prefix = np.zeros(1 << 64 - self._shift, bool)
        self._has_prefix[hashes >> self._shift] = True

    def occurrences(self, words: WordBatch) -> np.ndarray:
        """Return a (3, n) array with the first word index, last word index and window index of each match."""
        matches = [np.zeros((3, 0), np.int64)]
        for length, hashes in ngram_hashes(
            words.hashes(), max(self._lengths, default=0)
        ):
            if length not in self._lengths:
                continue
            starts = np.flatnonzero(
                self._has_prefix[(hashes >> self._shift).view(np.int64)]
            )
            starts = starts[words.text_of(starts) == words.text_of(starts + length - 1)]
            low, high = (
                np.searchsorted(self._hashes, hashes[starts], side)
                for side in ("left", "right")
            )
            starts = np.repeat(starts, high - low)
            candidates = np.stack(
                [starts, starts + length - 1, expand_ranges(low, high - low)]
            )
            for offset in range(0, len(starts), _HITS_PER_CHECK):
                batch = candidates[:, offset : offset + _HITS_PER_CHECK]
                matches.append(
                    batch[:, self._is_spelled(words, batch[0], length, batch[2])]
                )
        return np.concatenate(matches, axis=1)

    def items(self, window_ids: np.ndarray) -> set[str]:
        """Return the ids of the benchmark items that contain any of the given windows."""
        return set(
            self._items.take(np.unique(window_ids))
            .flatten()
            .drop_null()
            .unique()
            .to_pylist()
        )

    def _is_spelled(
        self, words: WordBatch, starts: np.ndarray, length: int, window_ids: np.ndarray
    ) -> np.ndarray:
        word_indices = starts[:, None] + np.arange(length)
        # Include the trailing space for every word except the last.
        sizes = (
            words.ends[word_indices]
            - words.starts[word_indices]
            + (np.arange(length) < length - 1)
        )
        data = np.frombuffer(words.data, np.uint8)[
            expand_ranges(words.starts[word_indices].ravel(), sizes.ravel())
        ]
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(sizes.sum(axis=1))),
            pa.py_buffer(data),
        ]
        ngrams = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
        return pc.equal(ngrams, self._wordings.take(window_ids)).to_numpy(
            zero_copy_only=False
        )


def _extract_windows(window_words: int, items: pa.RecordBatch) -> Iterator[Columns]:
    for chunk in chunk_slices(pc.binary_length(items["text"]).to_numpy()):
        item_ids, ngrams = [], []
        for item in items[chunk].to_pylist():
            words = split_words(item["text"], ALPHANUMERIC_TRANSLATION)
            num_windows = max(len(words) - window_words + 1, 1) if words else 0
            item_ids += [item["item_id"]] * num_windows
            ngrams += [
                b" ".join(words[start : start + window_words])
                for start in range(num_windows)
            ]
        yield {"item_id": item_ids, "wording": ngrams}


def _scan_texts(
    index: Broadcast[_WindowIndex], texts: list[bytes], earlier: list[dict | None]
) -> Columns:
    words = WordBatch(texts, ALPHANUMERIC_TRANSLATION)
    matches = index.value.occurrences(words)
    matches = matches[:, np.argsort(matches[0])]
    per_text = np.split(
        matches, np.searchsorted(matches[0], words.bounds[1:-1]), axis=1
    )
    result = defaultdict(list, n_words=words.counts)
    for offset, (first_words, last_words, window_ids), prior in zip(
        words.text_starts, per_text, earlier, strict=False
    ):
        n_hit, items, spans = 0, [], []
        if prior or len(window_ids):
            prior_starts, prior_ends = spans_to_arrays(
                prior["hit_spans"] if prior else []
            )
            starts, ends = merge_spans(
                np.append(words.starts[first_words], prior_starts + offset),
                np.append(words.ends[last_words], prior_ends + offset),
            )
            n_hit = (
                np.searchsorted(words.starts, ends)
                - np.searchsorted(words.starts, starts)
            ).sum()
            items = sorted(
                index.value.items(window_ids).union(prior["items"] if prior else [])
            )
            spans = spans_to_rows(starts - offset, ends - offset)
        result["n_hit"].append(n_hit)
        result["items"].append(items)
        result["hit_spans"].append(spans)
    return result


def _remove_hit_spans(texts: list[bytes], spans: list[list[dict[str, int]]]) -> Columns:
    return {
        "rest": [
            remove_spans(text, *spans_to_arrays(hits))
            for text, hits in zip(texts, spans, strict=True)
        ]
    }
