import re
from itertools import product
from random import Random

import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    with_ids,
    generate_text,
    table,
    create_df_with_conflicting_columns,
)
from tests.support.compare import get_physical_plan
from tollmark.llm.licenses.automata import Automaton
from tollmark.llm.licenses.scan import scan_licenses
from tollmark.llm.licenses.templates import FULL_TEXT_SCORE, MENTION_TEMPLATES

# The copyright holder is fictitious.
BSD_TWO_CLAUSE = """
 * Copyright (c) 2001 Example Works. Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
 *    following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
 *    following disclaimer in the documentation and/or other materials provided with the distribution.
 * THIS SOFTWARE IS PROVIDED BY EXAMPLE WORKS AND FRIENDS ``AS IS'' AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
 * BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
 * IN NO EVENT SHALL EXAMPLE WORKS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
 * DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS;
 * OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR
 * TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
 * POSSIBILITY OF SUCH DAMAGE.
"""
THIRD_CLAUSE = """3. Neither the name of Example Works nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission. THIS SOFTWARE IS"""


def test_automaton_matches_equivalent_regex():
    automaton = Automaton(
        "<<beginOptional>>title<<endOptional>> A, <<beginOptional>>b <<beginOptional>>c<<endOptional>> a<<endOptional>>"
        '<<var;name="x";original="c";match="c|b b">> <<var;name="y";match=".{1,3}">> c. <<var;name="z";match=".*">>'
    )
    pattern = re.compile("a(bc?a)?(c|bb).{1,2}c")
    for letters in map("".join, product("abc", repeat=8)):
        shortest_match_length = next(
            (length for length in range(9) if pattern.fullmatch(letters[:length])), 0
        )
        assert (
            automaton.match(letter.encode() for letter in letters)
            == shortest_match_length
        )


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "a <<beginOptional>>b",
        "a <<endOptional>>",
        "<<beginOptional>>a<<endOptional>>",
    ],
)
def test_rejects_malformed_templates(markup):
    with pytest.raises(ValueError, match="template"):
        Automaton(markup)


def test_full_license_match_requires_exact_mandatory_text(spark):
    texts = [
        BSD_TWO_CLAUSE,
        BSD_TWO_CLAUSE.replace("THIS SOFTWARE IS", THIRD_CLAUSE),
        BSD_TWO_CLAUSE.replace("are permitted", "are not permitted"),
        BSD_TWO_CLAUSE[:600],
        BSD_TWO_CLAUSE[600:],
        generate_text(Random(0), 150_000)
        + BSD_TWO_CLAUSE.replace("BY EXAMPLE WORKS AND FRIENDS", "").replace("1.", "-"),
    ]
    rows = (
        scan_licenses(table(spark, with_ids(texts)))
        .orderBy("doc_id")
        .select("licenses")
        .collect()
    )
    full_match_labels = [
        [match.label for match in row.licenses if match.score == FULL_TEXT_SCORE]
        for row in rows
    ]
    assert full_match_labels == [
        ["bsd-2-clause"],
        ["bsd-3-clause"],
        [],
        [],
        [],
        ["bsd-2-clause"],
    ]


def test_license_mentions_match_brute_force(spark):
    rng = Random(1)
    vocabulary = [
        "MIT",
        "mit",
        "Apache",
        "general",
        "PUBLIC",
        "license",
        "License,",
        "licensé",
        "general_public",
        "x",
    ]
    texts = EDGE_CASE_TEXTS + [
        " ".join(rng.choices(vocabulary, k=rng.randrange(30))) for _ in range(200)
    ]
    documents_df = create_df_with_conflicting_columns(
        spark, [*with_ids(texts), (None, "MIT license"), (None, "MIT license")]
    )
    scanned_df = scan_licenses(
        documents_df.withColumn("N_WORDS", documents_df.text), MENTION_TEMPLATES
    )
    assert scanned_df.columns == [*documents_df.columns, "n_words", "licenses"]
    assert (
        "Exchange" not in get_physical_plan(scanned_df)
        and get_physical_plan(scanned_df).count("ArrowEvalPython") == 1
    )
    rows = scanned_df.collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        words, phrases = alphanumeric_words(row.text), [
            alphanumeric_words(template.markup) for template in MENTION_TEMPLATES
        ]
        expected = [
            (start, template.label)
            for start in range(len(words))
            for template, phrase in zip(MENTION_TEMPLATES, phrases, strict=True)
            if words[start : start + len(phrase)] == phrase
        ]
        assert (
            row.n_words,
            [(match.start, match.label) for match in row.licenses],
        ) == (len(words), expected)
        assert [row[name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS


def test_handles_empty_input(spark):
    assert scan_licenses(table(spark, [])).collect() == []
