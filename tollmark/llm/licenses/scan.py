"""Runs the license automata over a corpus in one pass, without a shuffle."""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from tollmark.llm.licenses.automata import Automaton
from tollmark.llm.licenses.templates import TEMPLATES, Template
from tollmark.llm.support.tasks import Columns, text_bytes, compute_text_columns
from tollmark.llm.support.words import ALPHANUMERIC_TRANSLATION, WordBatch

_PREFIX_WORDS = 4
_LICENSE_FIELDS = "n_words long, licenses array<struct<start: long, end: long, template: int, label: string, score: double>>"


def scan_licenses(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of all template matches in ``text`` sorted by position.

    Each match has the ``start`` and exclusive ``end`` of the required text as zero-based word offsets, its
    ``template`` index, and that template's ``label`` and ``score``. Matches may overlap. Words are runs of
    ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.

    Each row is scanned independently and in full, so duplicate rows get identical results. Null or empty text has no
    words and no matches. Existing ``n_words`` and ``licenses`` columns are overwritten; all others pass through.
    """
    columns = compute_text_columns(
        documents.sparkSession,
        _LicenseScanner(templates),
        _LICENSE_FIELDS,
        text_bytes("text"),
    )
    return documents.withColumns(columns)


class _LicenseScanner:
    """Runs each automaton only at positions that match the hashes of its first few required words."""

    def __init__(self, templates: Sequence[Template]):
        self._by_opening: dict[tuple[np.uint64, ...], list[tuple[Automaton, tuple]]] = (
            defaultdict(list)
        )
        for template_idx, template in enumerate(templates):
            automaton = Automaton(template.markup)
            prefix = tuple(
                WordBatch(
                    automaton.opening[:_PREFIX_WORDS], ALPHANUMERIC_TRANSLATION
                ).hashes()
            )
            self._by_opening[prefix].append(
                (automaton, (template_idx, template.label, template.score))
            )
        self._may_open = np.zeros(1 << 16, bool)
        self._may_open[[prefix[0] >> 48 for prefix in self._by_opening]] = True

    def __call__(self, texts: list[bytes]) -> Columns:
        words = WordBatch(texts, ALPHANUMERIC_TRANSLATION)
        hashes = words.hashes()
        candidates = np.flatnonzero(self._may_open[(hashes >> 48).view(np.int64)])
        matches = [[] for _ in texts]
        for prefix, automata in self._by_opening.items():
            starts = candidates
            for offset, expected_hash in enumerate(prefix):
                starts = starts[
                    hashes.take(starts + offset, mode="clip") == expected_hash
                ]
            for start, doc_idx in zip(
                starts.tolist(), words.text_of(starts).tolist(), strict=True
            ):
                doc_start, doc_end = words.bounds[doc_idx : doc_idx + 2].tolist()
                for automaton, metadata in automata:
                    if length := automaton.match(words.spelled(start, doc_end)):
                        matches[doc_idx].append(
                            (start - doc_start, start - doc_start + length, *metadata)
                        )
        return {
            "n_words": words.counts,
            "licenses": [sorted(doc_matches) for doc_matches in matches],
        }
