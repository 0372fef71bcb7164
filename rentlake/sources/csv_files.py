"""Rows of headed CSV files with their position in the file, from a stream of records.

A file holds either the 11 raw card fields or at least the 13 fact columns, after an
optional unnamed index column; other widths are rejected. Empty files have no rows.
"""

from __future__ import annotations

import csv
from urllib.parse import unquote

INDEX_NAMES = ("", "_c0", "Unnamed: 0")
ROWS_PER_BATCH = 5_000


def column_places(path: str, header: list[str], raw_width: int, fact_columns: list[str]) -> tuple[bool, list[int]]:
    """Whether a file with this header is raw, and where its raw fields or ``fact_columns`` stand."""
    first = 1 if header[0] in INDEX_NAMES else 0
    names = header[first:]
    if len(names) == raw_width:
        return True, list(range(first, len(header)))
    if len(names) >= len(fact_columns) and set(fact_columns) <= set(names):
        return False, [header.index(c) for c in fact_columns]
    raise ValueError(f"{path}: {len(names)} data columns is neither a raw nor a clean listing file")


def rows_from_batches(batches, raw_width: int, fact_columns: list[str]):
    """Arrow batches of ``uri, only, record`` to batches of ``path, pos, is_raw, values``.

    The records of a file come together and in order, its header first. ``record`` is the
    text of a record, or null for one of a single value, which is ``only``.
    """
    import pyarrow as pa

    def batch_of(rows):
        path, pos, is_raw, values = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array(path, pa.string()), pa.array(pos, pa.int32()), pa.array(is_raw, pa.bool_()),
             pa.array(values, pa.list_(pa.string()))], names=["path", "pos", "is_raw", "values"])

    rows, last = [], None
    for batch in batches:
        for uri, only, record in zip(*(c.to_pylist() for c in batch.columns)):
            values = [only or ""] if record is None else next(csv.reader((record,)))
            if uri != last:
                last, path, position = uri, unquote(uri), 0
                is_raw, places = column_places(path, values, raw_width, fact_columns)
                continue
            rows.append((path, position, is_raw, [values[i] if i < len(values) else None for i in places]))
            position += 1
            if len(rows) >= ROWS_PER_BATCH:
                yield batch_of(rows)
                rows = []
    if rows:
        yield batch_of(rows)
