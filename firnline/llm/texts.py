"""Shared plumbing of the text operators: per-text functions as Arrow UDFs, word splitting."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

_LETTERS_AND_DIGITS = bytes(
    c + 32 if 0x41 <= c <= 0x5A
    else c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80
    else 0x20
    for c in range(256))
_LOWER_ASCII = bytes(c + 32 if 0x41 <= c <= 0x5A else c for c in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Words of digits, letters and non-ASCII characters, with A-Z in lower case (UTF-8)."""
    return text.translate(_LETTERS_AND_DIGITS).split()


def lower_ascii(text: bytes) -> bytes:
    return text.translate(_LOWER_ASCII)


def per_slice(ddl: str, prepare: Callable[[], Callable[[list[bytes]], Iterable[tuple]]],
              rows: int):
    """An Arrow UDF from a text column to a struct with the fields of ``ddl``.

    ``prepare`` runs once per task (models and tables are set up there) and returns the
    function that turns up to ``rows`` UTF-8 texts into one tuple of field values each. A null
    text counts as an empty one.
    """
    fields = [(f.name, to_arrow_type(f.dataType)) for f in StructType.fromDDL(ddl)]

    @F.arrow_udf(f"struct<{ddl}>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = prepare()
        for texts in batches:
            texts = texts.cast(pa.binary())
            found: list[tuple] = []
            for start in range(0, len(texts), rows):
                found += work([t or b"" for t in texts.slice(start, rows).to_pylist()])
            columns = list(zip(*found)) or [()] * len(fields)
            yield pa.StructArray.from_arrays(
                [pa.array(values, kind) for values, (_, kind) in zip(columns, fields)],
                [name for name, _ in fields])

    return run


def per_text(ddl: str, prepare: Callable[[], Callable[[bytes], tuple]]):
    """As :func:`per_slice`, for a function of a single text."""
    def prepare_slice():
        one = prepare()
        return lambda texts: map(one, texts)

    return per_slice(ddl, prepare_slice, rows=128)
