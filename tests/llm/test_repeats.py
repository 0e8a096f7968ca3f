from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from tests.llm import plain
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    replace_random_words,
    with_ids,
    generate_text,
    table,
    create_df_with_conflicting_columns,
)
from tollmark.llm.repeats.prefix_free import PrefixFreeParse
from tollmark.llm.repeats.spans import find_repeats, remove_repeats
from tollmark.llm.repeats.strings import rank_strings


def test_ranks_follow_lexicographic_order():
    rng = Random(8)
    data = bytes(rng.choices(b"\x00\x00\x00\x00\xff", k=300))
    starts = np.array([rng.randrange(270) for _ in range(500)])
    ends = starts + [rng.randrange(31) for _ in starts]
    strings = [data[start:end] for start, end in zip(starts, ends, strict=True)]
    assert rank_strings(data, starts, ends).tolist() == list(
        map(sorted(set(strings)).index, strings)
    )


@pytest.mark.parametrize(
    ("trigger_bytes", "mean_bytes", "depth"),
    [(2, 3, 12), (3, 8, 20), (10, 32, 5), (4, 1, 30)],
)
def test_prefix_free_parse_sorts_suffixes(trigger_bytes, mean_bytes, depth):
    rng = Random(depth)
    for _ in range(30):
        fragments = [
            bytes(rng.choices(b"\x00ab", k=rng.randint(1, 25))) for _ in range(4)
        ]
        texts = [
            b"".join(rng.choices(fragments, k=9)) + b"a" * depth * (i % 2)
            for i in range(6)
        ]
        parse = PrefixFreeParse(texts, trigger_bytes, mean_bytes)
        positions = np.array(
            [
                pos
                for start, end in pairwise(parse.text_bounds)
                for pos in range(start, end - depth + 1)
            ]
        )
        order, ties = parse.sort_suffixes(positions, depth)
        windows = [parse.data[pos : pos + depth] for pos in positions[order]]
        assert windows == sorted(windows)
        assert ties.tolist() == [
            False,
            *[first == second for first, second in pairwise(windows)],
        ]


@pytest.mark.parametrize(
    "shard_bytes", [1 << 20, 8_000], ids=["whole anchors", "spread anchors"]
)
def test_repeats_match_brute_force(spark, shard_bytes):
    rng = Random(9)
    passage, long_text, at_threshold, below_threshold, split_text = (
        generate_text(rng, num_words) for num_words in (120, 26_000, 60, 60, 60)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            f"{generate_text(rng, 30, 4)} {replace_random_words(rng, passage, n % 2)} {generate_text(rng, 30, 4)}"
            for n in range(60)
        ],
        *[
            f"{delimiter}{at_threshold[:400]}{delimiter}{below_threshold[:399]}{delimiter}"
            for delimiter in "12"
        ],
        *[split_text, split_text[:300], split_text[300:]],
        *[
            "q" * 400,
            "y" * 401,
            "é😀" * 90 + "!",
            long_text,
            long_text[130_800:131_500],
            2 * generate_text(rng, 70),
        ],
    ]
    duplicate_text = passage + generate_text(rng, 50)
    rows = [
        *with_ids(texts),
        (None, duplicate_text),
        (None, duplicate_text),
        (None, generate_text(rng, 50)),
        (8, generate_text(rng, 50)),
    ]
    expected = plain.repeats([text for _, text in rows], 400)
    actual = find_repeats(
        create_df_with_conflicting_columns(spark, rows), shard_bytes=shard_bytes
    ).collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    for row in actual:
        assert (row.repeats, row.kept) == expected[row.text]
        assert [row[name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS


def test_remove_repeats_respects_utf8_boundaries(spark):
    documents_df = create_df_with_conflicting_columns(
        spark, with_ids(["1 shared é!", "2 shared è?", None])
    )
    cleaned_df = remove_repeats(documents_df, 6)
    assert cleaned_df.columns == documents_df.columns
    assert [row.text for row in sorted(cleaned_df.collect())] == ["1!", "2?", None]


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(table(spark, [])).collect() == []
