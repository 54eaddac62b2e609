"""Small helpers that the text jobs share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text bytes that one block holds on average where a job works block by block.
BLOCK_BYTES = 24 << 20


def free_name(df: DataFrame, base: str) -> str:
    """``base``, or ``base`` with underscores before it until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = "_" + base
    return base


def utf8(text: str) -> Column:
    """A text column as UTF-8 bytes; null reads as empty."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def text_blocks(docs: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES) -> int:
    """Into how many blocks of about ``block_bytes`` the texts go; one scan, one number."""
    total = docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    return int(total // block_bytes) + 1


def parts_by_size(batch: pa.RecordBatch, text: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``size`` bytes of the binary column ``text``; a longer text is a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_pylist()
    first, total = 0, 0
    for i, n in enumerate(sizes):
        if i > first and total + n > size:
            yield batch.slice(first, i - first)
            first, total = i, 0
        total += n
    if first < len(sizes):
        yield batch.slice(first)
