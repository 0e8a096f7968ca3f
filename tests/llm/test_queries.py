"""Check the corpus reports against reference implementations on the smallest sample dataset."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm import plain
from tests.llm.corpus import alphanumeric_words, spaced_words
from tests.support.compare import to_sorted_tuples
from tollmark.llm import queries
from tollmark.llm.tokens.files import tokenizer_path


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    return dict(
        to_sorted_tuples(
            pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"])
        )
    )


def sha256(value):
    return hashlib.sha256(
        value if isinstance(value, bytes) else value.encode()
    ).hexdigest()


def test_license_report(spark, folder, texts):
    phrases = {
        "mit": "mit license",
        "apache": "apache license",
        "gpl": "general public license",
    }
    rows = queries.license_report(spark, folder).collect()
    assert len(rows) == len(texts) and any(row.n_base for row in rows)
    for row in rows:
        words = alphanumeric_words(texts[row.doc_id])
        matches = {
            start: label
            for label, phrase in phrases.items()
            for start in range(len(words))
            if " ".join(words[start : start + phrase.count(" ") + 1]) == phrase
        }
        match_range = (min(matches, default=None), max(matches, default=None))
        labels = sorted(set(matches.values()))
        assert row[1:6] == (len(words), len(matches), *match_range, ",".join(labels))
        assert set(labels) <= set(row.labels.split(",")) and (
            0 < row.score <= 1
        ) == bool(row.labels)


def test_contamination_report(spark, folder, texts):
    benchmark_items = to_sorted_tuples(pq.read_table(f"{folder}/benchmark.parquet"))
    expected = {
        doc_id: plain.compute_contamination(text, benchmark_items)
        for doc_id, text in texts.items()
    }
    assert to_sorted_tuples(queries.contamination_report(spark, folder)) == [
        (
            doc_id,
            num_words,
            num_hits,
            len(matches),
            sha256(",".join(matches)),
            is_contaminated,
        )
        for doc_id, (num_words, num_hits, matches, is_contaminated) in expected.items()
    ]


def test_token_file_index(spark, folder, texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_path("word_bpe_49k.json")))
    expected = []
    offset = 0
    for doc_id, text in texts.items():
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert to_sorted_tuples(queries.token_file_index(spark, folder)) == expected


def test_personal_data_report(spark, folder, texts):
    rows = queries.personal_data_report(spark, folder).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = plain.find_fixed_format_spans(text := texts[row.doc_id] or "")
        kind_counts = Counter(kind for *_, kind in spans)
        serialized_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert row[1:6] == (
            kind_counts["email"],
            kind_counts["ip"],
            kind_counts["card"],
            kind_counts["phone"],
            sha256(",".join(serialized_spans)),
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or any(map(str.isdigit, text))


def test_quality_scores(spark, data_root):
    data_dir = data_root / "sf0.01"
    labels = dict(
        to_sorted_tuples(
            pq.read_table(data_dir / "labels.parquet", columns=["doc_id", "quality"])
        )
    )
    rows = queries.quality_scores(spark, str(data_dir)).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean(is_correct) >= 0.95


def test_source_mix(spark, folder, texts):
    mix_pdf = queries.build_source_mix(spark, folder).toPandas()
    assert dict(zip(mix_pdf.doc_id, mix_pdf["size"], strict=True)) == {
        doc_id: len(spaced_words(text)) for doc_id, text in texts.items()
    }
    source_stats = mix_pdf.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(1.5 * mix_pdf["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2 + 1
    ).all()


def test_repeat_report(spark, folder, texts):
    expected = plain.repeats(list(texts.values()), 400)
    assert to_sorted_tuples(queries.build_repeat_report(spark, folder)) == [
        (
            doc_id,
            num_bytes := len((text or "").encode()),
            num_bytes - len(retained_bytes),
            len(spans),
            sha256(retained_bytes),
        )
        for doc_id, text in texts.items()
        for spans, retained_bytes in [expected[text]]
    ]


def test_near_duplicate_documents(spark, folder, texts):
    rows = queries.find_near_duplicate_documents(spark, folder).collect()
    assert Counter(row[:3] for row in rows) == plain.compute_near_duplicates(
        list(texts.items()), 2
    )
