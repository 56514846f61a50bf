"""Utilities for removing byte spans from text."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa

REMOVAL_SCHEMA = "n_bytes long, n_removed long, removed array<struct<start: int, end: int>>, kept binary, kept_text string"

_SPANS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

Span = tuple[int, int]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = (merged[-1][0], end)
    return merged


def build_removal_columns(
    texts: Sequence[bytes | None], spans: Iterable[Iterable[Span]]
) -> list[pa.Array]:
    """Remove the given spans from each text and return the columns of `REMOVAL_SCHEMA`.

    `kept` holds the exact remaining bytes. `kept_text` also drops partial UTF-8 characters at span boundaries, and is
    null for a null text.
    """
    rows = []
    for original, text_spans in zip(texts, spans):
        text, merged_spans = original or b"", merge_spans(text_spans)
        boundaries = [
            0,
            *(offset for span in merged_spans for offset in span),
            len(text),
        ]
        parts = [
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        kept_bytes = b"".join(parts)
        kept_text = (
            None
            if original is None
            else "".join(part.decode(errors="ignore") for part in parts)
        )
        rows.append(
            (
                len(text),
                len(text) - len(kept_bytes),
                merged_spans,
                kept_bytes,
                kept_text,
            )
        )
    arrow_types = (pa.int64(), pa.int64(), _SPANS_ARROW_TYPE, pa.binary(), pa.string())
    return [
        pa.array(column, arrow_type)
        for column, arrow_type in zip(zip(*rows), arrow_types)
    ]
