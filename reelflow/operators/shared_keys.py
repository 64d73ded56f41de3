"""Rows of two tables compared by the keys that they share, many pairs at once."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Shared keys and pairs of rows that are held at once, about.
SHARED, PAIRS = 1 << 22, 1 << 22


class KeyedRows(NamedTuple):
    """Each row's number of keys, and the keys and values of all rows in turn."""

    sizes: np.ndarray
    keys: np.ndarray
    values: np.ndarray


def keyed_rows(table: pa.Table, keys: str, values: str | None = None) -> KeyedRows:
    """Rows by their list columns ``keys`` and ``values``; without the latter each value is 1."""
    lists = table[keys].combine_chunks()
    flat = lists.flatten().to_numpy()
    return KeyedRows(lists.value_lengths().to_numpy(), flat,
                     table[values].combine_chunks().flatten().to_numpy() if values else np.ones(len(flat), "int64"))


def shared_keys(left: KeyedRows, right: KeyedRows) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For some rows of ``left`` after others: the first one's place, and two tables of them by all rows of ``right``.

    The tables hold the number of keys that two rows share and the sum of the
    products of their values. No row has a key twice. The work follows the
    number of shared keys, not the number of all keys.
    """
    width = len(right.sizes)
    order = np.argsort(right.keys, kind="stable")
    keys, values = right.keys[order], right.values[order]
    columns = np.repeat(np.arange(width), right.sizes)[order]
    first = np.searchsorted(keys, left.keys)
    found = np.searchsorted(keys, left.keys, "right") - first
    ends = np.append(0, np.cumsum(left.sizes))
    before = np.append(0, np.cumsum(found))[ends]
    start = 0
    while width and start < len(left.sizes):
        stop = min(start + PAIRS // width, np.searchsorted(before, before[start] + SHARED, "right") - 1)
        stop = max(stop, start + 1)
        part = slice(ends[start], ends[stop])
        n = found[part]
        place = np.arange(n.sum()) + np.repeat(first[part] - np.cumsum(n) + n, n)
        row = np.repeat(np.arange(stop - start) * width, left.sizes[start:stop])
        pair = np.repeat(row, n) + columns[place]
        products = np.repeat(left.values[part], n) * values[place]
        size = (stop - start) * width
        yield (start, np.bincount(pair, minlength=size).reshape(-1, width),
               np.bincount(pair, weights=products, minlength=size).reshape(-1, width))
        start = stop
