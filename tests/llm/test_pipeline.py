from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    spaced_words,
    table,
    create_df_with_conflicting_columns,
)
from tests.support.compare import to_sorted_tuples
from tollmark.workspace import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_full_output_of_previous_stage(spark, data_root):
    data_dir = data_root / "sf0.001"
    table_names = "documents", "labels", "benchmark"
    rows, labels, benchmark_items = (
        to_sorted_tuples(pq.read_table(data_dir / f"{name}.parquet"))
        for name in table_names
    )
    rows += [
        *rows[:3],
        (None,) * 5,
        *[(-1 - i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)],
    ]
    stage_dfs = [create_df_with_conflicting_columns(spark, rows, SCHEMA)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(data_dir))))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, deduplicated, decontaminated, mixed, token_index = (
        df.collect() for df in stage_dfs
    )

    retained_ids = {row.doc_id for row in filtered}
    assert (
        Counter(filtered) < Counter(raw)
        and sum((doc_id in retained_ids) != quality for doc_id, quality, _ in labels)
        <= 2
    )
    components = plain.compute_near_duplicates([row[:2] for row in filtered], 5)
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        {component for *_, component in components}
    )
    assert Counter(decontaminated) == Counter(
        row
        for row in deduplicated
        if not plain.compute_contamination(row.text, benchmark_items)[-1]
    )
    assert len(filtered) > len(deduplicated) > len(decontaminated)

    assert set(mixed) <= set(decontaminated) and max(Counter(mixed).values()) == 2
    word_counts = [
        sum(len(spaced_words(row.text)) for row in stage_rows)
        for stage_rows in (decontaminated, mixed)
    ]
    assert 1.45 <= word_counts[1] / word_counts[0] <= 1.55
    assert Counter(row.doc_id for row in token_index) == Counter(
        row.doc_id for row in mixed
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    schemas = {
        "documents": SCHEMA,
        "labels": "doc_id long, quality int",
        "benchmark": "item_id long, text string",
    }
    for name, schema in schemas.items():
        table(spark, [], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
