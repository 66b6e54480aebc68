"""A bitmap of fixed size that tells which rows a later join can use, so that tasks need not send the others."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Bits of the filter, and bytes of the segments in which it is put together. False hits cost a row each.
_FILTER, _SEGMENT = 1 << 26, 1 << 16


def passes(table: np.ndarray, node: int) -> bool:
    """Whether a node can be one of those that the filter was made from."""
    return bool(table[node % _FILTER >> 3] >> (node & 7) & 1)


def passing(table: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Which nodes of an array pass."""
    return (table[nodes % _FILTER >> 3] >> (nodes & 7) & 1).astype(bool)


def node_filter(nodes: DataFrame) -> np.ndarray:
    """Bitmap of 8 MB over the nodes' lowest bits."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(_FILTER // 8, np.uint8)
        for batch in batches:
            slot = batch["node"].to_numpy() % _FILTER
            np.bitwise_or.at(table, slot >> 3, (1 << (slot & 7)).astype(np.uint8))
        for at in range(0, table.size, _SEGMENT):
            if table[at : at + _SEGMENT].any():
                yield pa.RecordBatch.from_pydict({"segment": [at], "bits": [table[at : at + _SEGMENT].tobytes()]})

    def merge(segment: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(_SEGMENT, np.uint8)
        for batch in batches:
            for bits in batch["bits"]:
                table |= np.frombuffer(bits.as_py(), np.uint8)
        yield pa.RecordBatch.from_pydict({"segment": [segment[0].as_py()], "bits": [table.tobytes()]})

    kind = "segment long, bits binary"
    table = np.zeros(_FILTER // 8, np.uint8)
    for at, bits in nodes.select("node").mapInArrow(mark, kind).groupBy("segment").applyInArrow(merge, kind).collect():  # 128 rows at most
        table[at : at + _SEGMENT] = np.frombuffer(bits, np.uint8)
    return table
