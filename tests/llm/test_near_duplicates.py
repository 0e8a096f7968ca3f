from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    with_ids,
    generate_text,
    table,
    create_df_with_conflicting_columns,
)
from tollmark.llm.near_duplicates.components import (
    drop_near_duplicates,
    find_near_duplicates,
)
from tollmark.llm.near_duplicates.minhash import MinHash
from tollmark.llm.near_duplicates.tiles import assign_tiles
from tollmark.llm.support.arrays import list_column_to_matrix


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_corrected_jaccard_estimate_is_unbiased(bits):
    rng = Random(bits)
    minhash = MinHash(shingle_words=2, bits=bits)
    for num_edits in (0, 6, 30, 100):
        errors = []
        for _ in range(12):
            texts = [
                original := generate_text(rng, 100),
                replace_random_words(rng, original, num_edits),
            ]
            signatures = list_column_to_matrix(
                minhash.sketches([text.encode() for text in texts])["signature"]
            )
            first, second = (plain.get_shingles(text, 2) for text in texts)
            (estimate,) = minhash.estimate(signatures[0], signatures[1:])
            errors.append(estimate - len(first & second) / len(first | second))
        assert signatures[0].nbytes == 384 * bits // 8 and abs(np.mean(errors)) < 0.04


def test_tiles_cover_cross_kind_pairs_without_self_joining_skewed_kind(spark):
    members = [
        (1, doc_id, 0 if doc_id < 300 else doc_id, 1) for doc_id in range(325)
    ] + [(2, 0, 0, 1), (2, 1, 0, 1)]
    tiles = defaultdict(list)
    for row in assign_tiles(
        table(spark, members, "group long, doc_id long, kind long, weight long"), 10
    ).collect():
        tiles[row.group, row.left, row.right].append(row.doc_id)
    candidate_pairs = {
        pair for ids in tiles.values() for pair in combinations(sorted(ids), 2)
    }
    assert candidate_pairs >= {
        (first, second) for second in range(300, 325) for first in range(second)
    }
    assert len(tiles) == 3 + 2 * 30 and max(map(len, tiles.values())) < 40


@pytest.mark.parametrize(
    "block_shingles", [1 << 18, 4_000], ids=["one tile", "many tiles"]
)
def test_connected_components_match_brute_force(spark, block_shingles):
    rng = Random(10)
    tight_base, loose_base, chain_text, long_text = (
        generate_text(rng, num_words) for num_words in (120, 120, 120, 30_000)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one one",
        "one one one",
        long_text,
        replace_random_words(rng, long_text, 900),
    ]
    texts += [tight_base.upper()] * 20 + [
        replace_random_words(rng, tight_base, 2) for _ in range(60)
    ]
    texts += [replace_random_words(rng, loose_base, 4) for _ in range(60)] + [
        chain_text := replace_random_words(rng, chain_text, 5) for _ in range(25)
    ]
    for shared_shingles in (80, 79):
        words = generate_text(rng, 101, 10**4).split()
        texts += [" ".join(words), " ".join(words[: shared_shingles + 1])]
    rows = with_ids(rng.sample(texts, len(texts)))
    rows += [
        rows[0],
        (None, tight_base),
        (900, "first text"),
        (900, "second text"),
        (901, "Second text"),
    ]
    actual = find_near_duplicates(
        create_df_with_conflicting_columns(spark, rows),
        MinHash(2),
        block_shingles=block_shingles,
    ).collect()
    assert Counter(row[:3] for row in actual) == plain.compute_near_duplicates(rows, 2)
    assert all(row.kept == (row.doc_id == row.component_id) for row in actual)


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_text(Random(11), 200)
    rows = [
        (5, text),
        (3, replace_random_words(Random(0), text, 2)),
        (7, "same"),
        (7, "same"),
        (8, None),
        (9, None),
        (None, text),
    ]
    documents_df = create_df_with_conflicting_columns(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [rows[1], *rows[3:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []
