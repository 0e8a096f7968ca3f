import zlib
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, models

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    create_df_with_conflicting_columns,
)
from tollmark.llm.tokens import encoder
from tollmark.llm.tokens.dense_code import END, TOKENS, DenseCode
from tollmark.llm.tokens.files import (
    index_token_files,
    read_token_files,
    tokenizer_path,
    write_token_files,
)


@pytest.mark.parametrize("stoppers", [1, 128, 247])
def test_dense_code_round_trips_all_token_ids(stoppers):
    token_ids = np.random.default_rng(0).permutation(50_000)
    codec = DenseCode(token_ids[::-1], stoppers)
    decoded, offsets = codec.decode(
        [codec.encode(chunk) for chunk in (token_ids[:7], token_ids[:0], token_ids[7:])]
    )
    assert decoded.tolist() == token_ids.tolist() and offsets.tolist() == [
        0,
        7,
        7,
        50_000,
    ]


def test_dense_code_fit_minimizes_encoded_size():
    counts = np.random.default_rng(0).permutation(3_000 // np.arange(1, 1_001))
    token_ids = np.repeat(np.arange(1_000), counts)
    codec = DenseCode.fit(counts)
    assert len(codec.encode(counts.argmax(keepdims=True))) == 1
    assert len(codec.encode(token_ids)) == min(
        len(DenseCode(codec.ranked_ids, stoppers).encode(token_ids))
        for stoppers in range(1, 253)
    )


@pytest.mark.parametrize("damaged", [b"\x10\x01\x10", b"\x10\xff"])
def test_decode_rejects_corrupt_data(damaged):
    with pytest.raises(ValueError, match="control byte or an unfinished"):
        DenseCode(np.arange(1_000), 200).decode([damaged, b"\x10"])


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(monkeypatch, name):
    monkeypatch.setattr(encoder, "_WORDS_PER_GENERATION", 5)
    tokenizer_json = tokenizer_path(name).read_text(encoding="utf-8")
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    caching_encoder = encoder.TextEncoder(tokenizer_json)
    assert caching_encoder.is_word_by_word == name.startswith("word")
    fragments = [
        *" \t\n\v\f\r\x1c\x85 ́̌",
        *"JΣİéÉßµª×'1.#)",
        "s",
        "ll",
        "word",
        "<|endoftext|>",
    ]

    @settings(deadline=None, database=None, max_examples=300)
    @given(st.lists(st.sampled_from(fragments) | st.text(max_size=2)).map("".join))
    def assert_matches_reference(text):
        token_ids = np.frombuffer(caching_encoder(text.encode()), caching_encoder.dtype)
        assert (
            token_ids.tolist()
            == reference_tokenizer.encode(text, add_special_tokens=False).ids
        )

    assert_matches_reference()


def test_token_files_round_trip_all_documents_in_order(
    spark, scattered, configure, tmp_path
):
    rng = Random(3)
    path = tokenizer_path("word_bpe_49k.json")
    texts = [
        *EDGE_CASE_TEXTS,
        "# ﻿ <|endoftext|>",
        *[generate_text(rng, rng.randrange(300)) for _ in range(60)],
    ]
    rows = [
        *zip(range(-5, 1_000, 3), texts, strict=False),
        (2**62, "twice"),
        (2**62, "twice"),
        (None, "last"),
    ]
    write_token_files(
        create_df_with_conflicting_columns(spark, rng.sample(rows, len(rows))),
        path,
        2,
        str(tmp_path),
    )

    files = sorted((tmp_path / "tokens").glob("part-*"))
    stored_doc_ids = [
        record.partition(TOKENS)[0][1:]
        for file in files
        for record in file.read_bytes().split(END)[:-1]
    ]
    assert len(files) > 1 and stored_doc_ids == [
        b"" if doc_id is None else b"%d" % doc_id for doc_id, _ in rows
    ]

    configure(
        {
            "spark.sql.files.maxPartitionBytes": "16384",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    tokenizer = Tokenizer.from_file(str(path))
    sequences = [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for _, text in rows
    ]
    records = sorted(
        read_token_files(spark, str(tmp_path)).collect(),
        key=lambda record: record.place,
    )
    assert [record.ids for record in records] == [
        sequence.tobytes() for sequence in sequences
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    expected = [
        (row[0], offset, len(sequence), zlib.crc32(sequence))
        for row, offset, sequence in zip(rows, offsets, sequences, strict=False)
    ]
    assert (
        sorted(
            index_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
        )
        == expected
    )


def test_write_accepts_empty_input_and_rejects_existing_output(spark, tmp_path):
    write_args = table(spark, []), tokenizer_path("word_bpe_49k.json"), 2, str(tmp_path)
    assert index_token_files(spark, write_token_files(*write_args)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(*write_args)


def test_vocab_size_and_dtype_match_loaded_tokenizer():
    unigram = Tokenizer(models.Unigram([("a", -1.0), ("b", -2.0)]))
    unigram.add_special_tokens(["<end>"])
    large_vocab_tokenizer = Tokenizer(
        models.WordLevel(
            {f"w{token_id}": token_id for token_id in range(70_000)}, unk_token="w0"
        )
    )
    pretrained_tokenizers = [
        Tokenizer.from_file(str(tokenizer_path(name)))
        for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
    ]
    for tokenizer, expected_itemsize in [
        (unigram, 2),
        (large_vocab_tokenizer, 4),
        *[(pretrained, 2) for pretrained in pretrained_tokenizers],
    ]:
        vocab_size, dtype = encoder.get_vocab_size_and_dtype(tokenizer.to_str())
        assert (vocab_size, dtype.itemsize) == (
            max(tokenizer.get_vocab().values()) + 1,
            expected_itemsize,
        )
