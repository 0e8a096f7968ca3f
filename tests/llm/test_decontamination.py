from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import plain
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    with_ids,
    generate_text,
    table,
    create_df_with_conflicting_columns,
)
from tollmark.llm.decontamination import _WindowIndex, decontaminate, find_contamination
from tollmark.llm.support.words import ALPHANUMERIC_TRANSLATION, WordBatch

BENCHMARK_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize(
    "max_index_bytes", [1 << 20, 6_000], ids=["one broadcast", "several parts"]
)
def test_contamination_matches_brute_force(spark, max_index_bytes):
    rng = Random(2)
    passages = [
        generate_text(rng, num_words) for num_words in (1, 2, 12, 13, 14, 40, 60)
    ]
    benchmark_items = [
        *enumerate(passages, 7),
        (7, passages[0]),
        (100, passages[5]),
        (None, "no id"),
        (1, None),
        (2, "?!"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "NO, ID",
        "no",
        "id",
        generate_text(rng, 20_000) + " " + passages[3],
    ]
    for _ in range(80):
        excerpts = [
            " ".join(
                rng.choice(passages).split()[rng.randrange(2) :][: rng.randrange(70)]
            )
            for _ in "ab"
        ]
        texts.append(
            f"{generate_text(rng, rng.randrange(400))}\n{excerpts[0].upper().replace(' ', ' -- ')} {excerpts[1]}"
        )
    documents_df = create_df_with_conflicting_columns(
        spark, [*with_ids(texts), (None, texts[-1]), (None, texts[-1])]
    )
    rows = find_contamination(
        documents_df,
        table(spark, benchmark_items, BENCHMARK_SCHEMA),
        max_index_bytes=max_index_bytes,
    ).collect()
    assert len(rows) == len(texts) + 2 and {
        row.contaminated for row in rows if row.n_hit
    } == {True, False}
    for row in rows:
        assert (
            row.n_words,
            row.n_hit,
            row["items"],
            row.contaminated,
        ) == plain.compute_contamination(row.text, benchmark_items)
        assert [row[name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS


def test_hash_collision_does_not_cause_false_match(monkeypatch):
    monkeypatch.setattr(
        WordBatch, "hashes", lambda batch: np.zeros(len(batch.starts), np.uint64)
    )
    window_index = _WindowIndex(
        pa.table({"item_id": ["1", "2"], "wording": [b"a b", b"c d"]})
    )
    start_positions, _, matched_windows = window_index.occurrences(
        WordBatch([b"x y C-D a", b"b"], ALPHANUMERIC_TRANSLATION)
    )
    assert (start_positions.tolist(), window_index.items(matched_windows)) == (
        [2],
        {"2"},
    )


def test_drops_documents_at_threshold_or_removes_matched_spans(spark):
    texts = ["Rare Phrase" + " x" * 38, "é rare, phrase" + " x" * 38, None, "clean"]
    documents_df = create_df_with_conflicting_columns(spark, with_ids(texts))
    benchmark_df = table(spark, [(1, "rare phrase")], BENCHMARK_SCHEMA)
    assert (
        sorted(decontaminate(documents_df, benchmark_df).collect())
        == sorted(documents_df.collect())[1:]
    )
    cleaned_df = decontaminate(documents_df, benchmark_df, remove="spans")
    assert cleaned_df.columns == documents_df.columns
    assert [row.text for row in sorted(cleaned_df.collect())] == [
        " x" * 38,
        "é " + " x" * 38,
        None,
        "clean",
    ]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            table(spark, []), table(spark, [(1, "a")], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert (
        find_contamination(table(spark, [(1, "a")]), table(spark, [], BENCHMARK_SCHEMA))
        .first()
        .n_hit
        == 0
    )
