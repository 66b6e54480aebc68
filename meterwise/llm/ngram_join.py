"""Exact similarity join of documents on their word shingles, with adaptive multi-match prefixes.

Shingles have one global order: those that many documents share come last, the rest by hash. Two sets with a
Jaccard similarity of at least t share at least ``m`` of the first ``n - ceil(t n) + m`` shingles of each, for any m.
Each document picks the m with the least estimated cost: a longer prefix means more rows to shuffle, but m common
shingles instead of one leave fewer candidates to verify. A pair needs as many as the less demanding of the two asks.

Equal sets count once. Candidates form clusters; each document's shingles travel to its cluster, where sets are
compared exactly, so nothing the size of all pairs of a group is ever written. A large cluster is compared in blocks;
only sets that are not yet linked to most of it go to every block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.llm.components import connected_components
from meterwise.llm.node_filter import node_filter, passes, passing
from meterwise.llm.odd_sketches import cluster_links
from meterwise.llm.words import free_name, set_hash, shingle_set, small_batches, word_hashes
from meterwise.sources.sinks import write_table

#: Rows of the frequency sketch and counters in each; its size is fixed, whatever the input's.
_ROWS = 2
_SLOTS = 1 << 22
_SEGMENT = 1 << 16
#: Documents that hold a frequent shingle, at least.
_FREQUENT = 12
#: Rows of a bucket that are still paired one by one.
_SMALL = 48
#: Cost of verifying a candidate, in prefix rows, and the candidates expected from a shingle not known as frequent.
_VERIFY, _USUAL = 8.0, 0.25


def _shingle_sets(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    for part in small_batches(iter([batch])):
        words, at = word_hashes(part["text"])
        yield from (shingle_set(words[at[i] : at[i + 1]], width) for i in range(part.num_rows))


def _slots(found: np.ndarray, row: int) -> np.ndarray:
    """Where a set's shingles are counted in one of the sketch's rows, each of which uses other bits of their hashes."""
    return (found >> np.uint64(24 * row) & np.uint64(_SLOTS - 1)).astype(np.int64)


def _merged_table(parts: DataFrame, merge: np.ufunc, kind: type) -> np.ndarray:
    """The sketch put together from segments (segment, counts) of all tasks; its size is fixed."""

    def total(segment: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_SEGMENT, np.uint32)
        for batch in batches:
            for part in batch["counts"]:
                merge(counts, np.ascontiguousarray(np.frombuffer(part.as_py(), np.uint8).reshape(4, -1).T).view(np.uint32).ravel(), out=counts)
        short = np.minimum(counts, np.iinfo(kind).max).astype(kind)
        yield pa.RecordBatch.from_pydict({"segment": [segment[0].as_py()], "counts": [short.tobytes()]})

    table = np.zeros(_ROWS * _SLOTS, kind)
    for segment, data in parts.groupBy("segment").applyInArrow(total, "segment long, counts binary").toLocalIterator():
        table[segment : segment + _SEGMENT] = np.frombuffer(data, kind)
    return table.reshape(_ROWS, _SLOTS)


def _segments(table: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A task's sketch in segments. The high bytes, nearly all zero, are put together, so that they compress well."""
    table = table.ravel()
    for at in range(0, table.size, _SEGMENT):
        part = table[at : at + _SEGMENT]
        if part.any():
            yield pa.RecordBatch.from_pydict({"segment": [at], "counts": [part.view(np.uint8).reshape(-1, 4).T.tobytes()]})


def crowded(counts: np.ndarray) -> np.ndarray:
    """Which slots of a row may hold a frequent shingle: those half a standard deviation or more above the middle."""
    middle, high = np.percentile(counts, [50, 70])
    return counts >= max(2, middle + 1, high)


def frequency_levels(docs: DataFrame, width: int) -> np.ndarray:
    """For each slot of each row of a hash table, how frequent its shingles are, in powers of two (0: not frequent).

    A shingle is as frequent as the lowest of its slots. A first sketch counts all shingles. It fills up as a corpus
    grows, so it only tells which shingles may be frequent; these are then counted one by one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((_ROWS, _SLOTS), np.uint32)
        for batch in batches:
            for found in _shingle_sets(batch, width):
                for row in range(_ROWS):
                    np.add.at(counts[row], _slots(found, row), 1)
        yield from _segments(counts)

    counts = _merged_table(docs.select("text").mapInArrow(count, "segment long, counts binary"), np.add, np.uint16)
    shared = docs.sparkSession.sparkContext.broadcast(np.stack([np.packbits(crowded(row)) for row in counts]))  # 1 MB

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [np.unpackbits(row).view(bool) for row in shared.value]
        for batch in batches:
            for part in small_batches(iter([batch])):
                found = np.concatenate([np.zeros(0, np.uint64), *_shingle_sets(part, width)])
                for row, table in enumerate(tables):
                    found = found[table[_slots(found, row)]]
                values, times = np.unique(found, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(times)], ["shingle", "n"])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = np.zeros((_ROWS, _SLOTS), np.uint32)
        for batch in batches:
            found = batch["shingle"].to_numpy().view(np.uint64)
            level = np.log2(batch["n"].to_numpy() / _FREQUENT).astype(np.uint32) + np.uint32(1)
            for row in range(_ROWS):
                np.maximum.at(levels[row], _slots(found, row), level)
        yield from _segments(levels)

    frequent = docs.select("text").mapInArrow(possible, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return _merged_table(frequent.where(F.col("n") >= _FREQUENT).mapInArrow(mark, "segment long, counts binary"), np.maximum, np.uint8)


def prefix(found: np.ndarray, levels: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The shingles of a set to join on, and how many of them another document must share."""
    n = found.size
    needed = -(-percent * n // 100)
    level = np.min([table[_slots(found, row)] for row, table in enumerate(np.atleast_2d(levels))], axis=0)
    order = np.argsort(level, kind="stable")  # the set is sorted by hash already
    others = np.cumsum(np.where(level[order] > 0, np.exp2(level[order].astype(float)), _USUAL))
    options = [m for m in (1, 2, 4, 8, 16, 32, 64) if m <= needed]
    lengths = [n - needed + m for m in options]
    costs = [length + _VERIFY * others[length - 1] / m for m, length in zip(options, lengths, strict=True)]
    best = int(np.argmin(costs))
    return found[order[: lengths[best]]], options[best]


class _Forest:
    """Disjoint sets over 0..n-1, each led by its smallest member."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.find(i), self.find(j)
        self.parent[max(i, j)] = min(i, j)


def similar_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links from a set to an earlier one that connect all sets whose similarity reaches ``percent``."""
    sizes = np.array([s.size for s in sets])
    values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    starts = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
    counts = np.diff(np.append(starts, values.size))
    lists = np.repeat(np.arange(starts.size), counts)
    shared = counts[lists] > 1
    lists, holders = lists[shared], owners[shared]
    by_set = np.argsort(holders, kind="stable")
    bounds = np.searchsorted(holders[by_set], np.arange(len(sets) + 1))
    forest = _Forest(len(sets))
    together = 1 + (1 << 20) // len(sets)  # a shingle's list has each set at most once, so this bounds the memory
    for i in range(len(sets)):
        own = lists[by_set[bounds[i] : bounds[i + 1]]]
        if own.size:
            both = np.zeros(len(sets), np.int64)
            for at in range(0, own.size, together):
                members = [owners[starts[k] : starts[k] + counts[k]] for k in own[at : at + together].tolist()]
                both += np.bincount(np.concatenate(members), minlength=len(sets))
            both[: i + 1] = 0
            for j in np.flatnonzero((both > 0) & (100 * both >= percent * (sizes + sizes[i] - both))).tolist():
                forest.join(i, j)
    return [(i, r) for i in range(len(sets)) if (r := forest.find(i)) != i]


def _bucket_pairs(columns: list[np.ndarray], percent: int) -> Iterator[pa.RecordBatch]:
    """Candidates (a, b, need) of whole buckets, which are sorted by shingle and node and hold each node once.

    A large bucket only links its nodes with the first one; need is 0 there, as that suffices to compare them all.
    """
    shingle, node, size, need = columns
    starts = np.flatnonzero(np.concatenate(([True], shingle[1:] != shingle[:-1]))) if shingle.size else np.zeros(0, int)
    counts = np.diff(np.append(starts, shingle.size))
    for k in np.unique(counts[counts > 1]).tolist():
        first = starts[counts == k][:, None]
        if k <= _SMALL:
            i, j = np.triu_indices(k, 1)
            a, b = (first + i).ravel(), (first + j).ravel()
            near = 100 * np.minimum(size[a], size[b]).astype(np.int64) >= percent * np.maximum(size[a], size[b]).astype(np.int64)
            a, b = a[near], b[near]
            asked = np.minimum(need[a], need[b])
        else:
            b = (first + np.arange(1, k)).ravel()
            a = np.repeat(first.ravel(), k - 1)
            asked = np.zeros(a.size, np.int32)
        if a.size:
            yield pa.RecordBatch.from_pydict({"a": node[a], "b": node[b], "need": asked})


def _sorted_groups(batches: Iterator[pa.RecordBatch], names: list[str], most: int = 0) -> Iterator[list[np.ndarray]]:
    """Columns of whole groups by the first column, from rows sorted by the first two; rows that repeat both are left out.

    With ``most``, a group above a thousand times that many rows comes in pieces of more than ``most`` rows, which all
    begin with its first ones.
    """
    held: list[np.ndarray] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch[c].to_numpy(zero_copy_only=False) for c in names]
        columns = [np.concatenate(x) for x in zip(held, columns, strict=True)] if held else columns
        new = np.ones(columns[0].size, bool)
        new[1:] = (columns[0][1:] != columns[0][:-1]) | (columns[1][1:] != columns[1][:-1])
        columns = [c[new] for c in columns]
        last = int(np.searchsorted(columns[0], columns[0][-1]))
        if last:
            yield [c[:last] for c in columns]
        held = [c[last:] for c in columns]
        if most and held[0].size > 1000 * most:
            yield held
            held = [c[: most + 1] for c in held]
    if held:
        yield held


def candidate_links(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between shingle sets that connect every two with enough common prefix shingles."""
    shared = docs.sparkSession.sparkContext.broadcast(frequency_levels(docs, width))  # 8 MB at any input size

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            nodes, rows = [], []
            for found in _shingle_sets(batch, width):
                if found.size and (node := set_hash(found)) not in seen:
                    seen.add(node)
                    nodes.append(node)
                    rows.append((*prefix(found, shared.value, percent), found.size))
            if rows:
                times = [r[0].size for r in rows]
                yield pa.RecordBatch.from_pydict(
                    {
                        "shingle": np.concatenate([r[0] for r in rows]).view(np.int64),
                        "node": np.repeat(np.array(nodes, np.int64), times),
                        "size": np.repeat(np.array([r[2] for r in rows], np.int32), times),
                        "need": np.repeat(np.array([r[1] for r in rows], np.int32), times),
                    }
                )

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _sorted_groups(batches, ["shingle", "node", "size", "need"], _SMALL):
            yield from _bucket_pairs(columns, percent)

    rows = docs.select("text").mapInArrow(emit, "shingle long, node long, size int, need int")
    found = rows.repartition("shingle").sortWithinPartitions("shingle", "node").mapInArrow(pairs, "a long, b long, need int")
    return found.groupBy("a", "b").agg(F.count("*").alias("n"), F.min("need").alias("need")).where("n >= need").select("a", "b")


def candidate_clusters(docs: DataFrame, nodes: DataFrame, width: int, percent: int, large: int = 1 << 21) -> DataFrame:
    """Clusters (node, cluster) of shingle sets, such that all similar sets are in one cluster.

    A cluster with more than ``large`` shingles may only hold together by frequent shingles that the sketch did not
    tell from others. Its sets are joined again without the rest, as long as that leaves less than half in such clusters.
    """
    found, part, before = [], docs, None
    while True:
        clusters = connected_components(candidate_links(part, width, percent)).withColumnRenamed("component", "cluster")
        if before is not None:
            clusters = clusters.join(rest, "node", "left_semi")  # the filter lets some others pass
        sizes = clusters.join(nodes, "node").groupBy("cluster").agg((F.sum("n_shingles") > large).alias("large"))
        clusters = write_table(clusters.join(sizes, "cluster"), "clusters")
        rest = clusters.where("large").select("node")
        count = rest.count()
        if not count or (before is not None and 2 * count > before):
            found.append(clusters)
            return reduce(DataFrame.union, found).select("node", "cluster")
        found.append(clusters.where("not large"))
        part, before = _with_sets(docs, rest, width), count


def _with_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """Texts whose shingle sets are among the nodes, and a few others."""
    shared = docs.sparkSession.sparkContext.broadcast(node_filter(nodes))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [s.size > 0 and passes(shared.value, set_hash(s)) for s in _shingle_sets(batch, width)]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.select("text").mapInArrow(keep, "text string")


def similarity_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` / 100 of their word shingles.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable by links. Words are parted by ASCII
    white space, with A-Z as a-z; fewer than ``width`` words are one shingle. Documents without words link with none
    and stand alone. Every row is returned, rows with equal or null ids too; null is no component's id unless all are.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(set_hash(s) if s.size else None, s.size) for s in _shingle_sets(batch, width)]
            columns = [batch["doc_id"], pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "node", "n_shingles"])

    rows = write_table(docs.mapInArrow(members, "doc_id long, node long, n_shingles long"), "shingle_sets")
    nodes = rows.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first"), F.max("n_shingles").alias("n_shingles"))
    clusters = candidate_clusters(docs, nodes, width, percent)
    links = connected_components(cluster_links(docs, clusters, nodes, width, percent, similar_links))
    nodes = nodes.join(links, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    found = nodes.join(least, "component").select("node", "component_id")
    return rows.join(found, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_per_component(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Of each group of similar documents, keep one row of the smallest id. Rows with a null id always stay."""
    found = similarity_components(docs, width, percent).where("doc_id is not null")
    ids = found.groupBy("doc_id").agg(F.count("*").alias("n"), F.max(F.col("doc_id") == F.col("component_id")).alias("kept"))
    ids = write_table(ids.where("n > 1 or not kept"), "joined_ids")
    shared = docs.sparkSession.sparkContext.broadcast(node_filter(ids.select(F.xxhash64("doc_id").alias("node"))))

    @F.pandas_udf("boolean")
    def listed(nodes: pd.Series) -> pd.Series:
        return pd.Series(passing(shared.value, nodes.to_numpy()))

    # most rows are alone with their id and stay, so that only the others' texts, and a few more, need to be sent
    sent = F.col("doc_id").isNotNull() & listed(F.xxhash64(F.col("doc_id").cast("long")))
    name, row = (free_name(docs.columns, c) for c in ("_dropped", "_row"))
    dropped = ids.where("not kept").select(F.col("doc_id").alias(name))
    one = Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    chosen = docs.where(sent).join(dropped, F.col("doc_id") == F.col(name), "left_anti").withColumn(row, F.row_number().over(one))
    return docs.where(~sent).union(chosen.where(f"{row} = 1").drop(row))


def document_ngram_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return similarity_components(spark.read.parquet(f"{data_dir}/documents.parquet"))
