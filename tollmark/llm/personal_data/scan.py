"""Applies the personal data model to a corpus in one pass, without a shuffle."""

from bisect import bisect_left
from collections.abc import Iterator
from functools import cache, partial
from itertools import accumulate

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tollmark.llm.personal_data.examples import generate_examples
from tollmark.llm.personal_data.formats import Span, find_fixed_formats
from tollmark.llm.personal_data.model import SegmentModel
from tollmark.llm.support.tasks import Columns, text_bytes, compute_text_columns

_TRAINING_SENTENCES = 3_000
_PERSONAL_DATA_FIELDS = "personal_data array<struct<start: long, end: long, kind: string, is_fixed_format: boolean>>"


@cache
def default_model() -> SegmentModel:
    """Return a model trained on synthetic sentences. Use ``SegmentModel.fit`` to train on annotated texts instead."""
    return SegmentModel.fit(generate_examples(_TRAINING_SENTENCES))


def find_personal_data(
    documents: DataFrame, model: SegmentModel | None = None
) -> DataFrame:
    """Add ``personal_data``: each span's ``start`` and exclusive ``end`` in code points of ``text``, and its ``kind``.

    Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers are always reported,
    with ``is_fixed_format`` set. The model adds the entities that do not overlap those. Spans are sorted by start.

    Each row is scanned independently and in full, so duplicate rows get identical results. A null or empty text has
    no spans. Other columns pass through; an existing ``personal_data`` column is overwritten.
    """
    batch_fn = partial(
        _list_spans,
        documents.sparkSession.sparkContext.broadcast(model or default_model()),
    )
    return documents.withColumns(
        compute_text_columns(
            documents.sparkSession, batch_fn, _PERSONAL_DATA_FIELDS, text_bytes("text")
        )
    )


def mask_personal_data(
    documents: DataFrame, model: SegmentModel | None = None
) -> DataFrame:
    """Replace each span from ``find_personal_data`` with a placeholder such as ``<EMAIL>``. Null texts stay null."""
    batch_fn = partial(
        _mask_spans,
        documents.sparkSession.sparkContext.broadcast(model or default_model()),
    )
    masked = compute_text_columns(
        documents.sparkSession, batch_fn, "masked string", text_bytes("text")
    )["masked"]
    return documents.withColumn("text", when(col("text").isNotNull(), masked))


def _scan_texts(
    model: SegmentModel, texts: list[bytes]
) -> Iterator[tuple[str, list[tuple[int, int, str, bool]]]]:
    decoded = [text.decode(errors="replace") for text in texts]
    return (
        (text, _merge_spans(text, entities))
        for text, entities in zip(decoded, model.find_all(decoded), strict=True)
    )


def _merge_spans(text: str, entities: list[Span]) -> list[tuple[int, int, str, bool]]:
    fixed_spans = find_fixed_formats(text)
    starts = [span.start for span in fixed_spans]
    max_ends = [0, *accumulate((span.end for span in fixed_spans), max)]
    non_overlapping = [
        span
        for span in entities
        if max_ends[bisect_left(starts, span.end)] <= span.start
    ]
    return sorted(
        [(*span, True) for span in fixed_spans]
        + [(*span, False) for span in non_overlapping],
        key=lambda span: span[0],
    )


def _list_spans(model: Broadcast[SegmentModel], texts: list[bytes]) -> Columns:
    return {"personal_data": [spans for _, spans in _scan_texts(model.value, texts)]}


def _mask_spans(model: Broadcast[SegmentModel], texts: list[bytes]) -> Columns:
    masked = []
    for text, spans in _scan_texts(model.value, texts):
        parts, cursor = [], 0
        for start, end, kind, _ in spans:
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind.upper()}>"]
            cursor = max(cursor, end)
        masked.append("".join([*parts, text[cursor:]]))
    return {"masked": masked}
