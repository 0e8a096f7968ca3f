import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, lit, nullif, sqrt

from tests.llm.corpus import alphanumeric_words, spaced_words
from tests.support.compare import to_sorted_tuples
from tollmark.llm.support import joins
from tollmark.llm.support.arrays import merge_spans
from tollmark.llm.support.tasks import chunk_slices, map_groups
from tollmark.llm.support.words import (
    ALPHANUMERIC_TRANSLATION,
    WHITESPACE_TRANSLATION,
    WordBatch,
)


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAb_ \n\x00é", max_size=40), max_size=6))
def test_word_hashes_match_iff_words_are_equal(texts):
    for translation, tokenize in (
        (ALPHANUMERIC_TRANSLATION, alphanumeric_words),
        (WHITESPACE_TRANSLATION, spaced_words),
    ):
        batch = WordBatch([text.encode() for text in texts], translation)
        expected = [word for text in texts for word in tokenize(text)]
        assert batch.counts.tolist() == [len(tokenize(text)) for text in texts]
        assert (
            len(set(zip(expected, batch.hashes(), strict=True)))
            == len(set(expected))
            == len(set(batch.hashes()))
        )


def test_long_word_hash_depends_on_every_byte():
    words = [b"a" * position + b"b" + b"a" * (99 - position) for position in range(100)]
    assert len(set(WordBatch(words, WHITESPACE_TRANSLATION).hashes())) == 100


def test_merges_adjacent_and_nested_spans():
    starts, ends = merge_spans(np.array([9, 0, 3, 1]), np.array([10, 3, 8, 2]))
    assert (starts.tolist(), ends.tolist()) == ([0, 9], [8, 10])


def test_chunks_cover_all_items_in_order():
    assert list(chunk_slices(np.array([0, 6, 6, 25, 0, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert list(chunk_slices(np.array([], int), 10)) == []


def test_map_groups_preserves_groups_across_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    df = spark.range(900).select(floor(sqrt("id")).alias("key"))
    group_sizes_df = map_groups(
        df,
        ["key"],
        lambda group: {"key": group["key"][:1], "n": [len(group)]},
        "key long, n long",
    )
    assert to_sorted_tuples(group_sizes_df) == [(key, 2 * key + 1) for key in range(30)]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("limit", [1, 8, 10_000])
def test_joins_match_native_join_at_any_broadcast_limit(spark, monkeypatch, how, limit):
    monkeypatch.setattr(joins, "_MAX_FILTER_WORDS", limit)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    df = spark.range(0, 600, 1, 2).select(nullif(col("id") % 500, lit(7)).alias("key"))
    lookup_df = spark.range(0, 700, 7, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    expected = to_sorted_tuples(df.join(lookup_df, "key", how))
    assert (
        to_sorted_tuples(joins.bloom_filter_join(df, lookup_df, ["key"], how))
        == expected
    )
    assert to_sorted_tuples(joins.lookup_join(df, lookup_df, ["key"], how)) == expected
