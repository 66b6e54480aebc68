"""Near duplicates by MinHash bands, checked with odd sketches and then exactly.

A document's MinHash samples serve twice. Groups of four of them are bands: documents that agree in a band share a
bucket. All samples together are folded into an odd sketch, a bitmap in which each sample flips one bit. Samples that
two documents share cancel out when their sketches are XORed, so the number of bits left tells high similarities
apart well. It decides which documents of a bucket belong to one cluster. Clusters are then compared on full shingle sets.

Equal sets count once. Neither step lists all pairs: once a set is linked, only those still unlinked are compared with
it, so a group of near copies takes one comparison for each member.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.components import connected_components
from meterwise.llm.node_filter import node_filter, passes
from meterwise.llm.words import mix, set_hash, shingle_set, small_batches, word_hashes
from meterwise.operators.joins import salted_join
from meterwise.sources.sinks import write_table

#: 32 bands of 4 samples miss a pair with a similarity of 0.8 once in 20 million times.
_BANDS, _BAND = 32, 4
_SAMPLES, _BITS = 256, 512
#: Sketches of sets with a similarity of 0.8 differ in 84 bits, with a standard deviation of 10; this is 5 of them more.
_DIFFERENT = 136
_FACTORS = mix(np.arange(1, _SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)
#: Nodes of a bucket that are held together. A larger bucket is one cluster, without a look at its sketches.
_BUCKET = 1 << 16
#: Shingles compared together in one task, and about how many sets of a larger cluster are copied to all its tasks.
_BLOCK, _PIVOTS = 1 << 21, 16


def minhashes(found: np.ndarray) -> np.ndarray:
    """For each of the fixed hash functions, the least value over a set of shingle hashes."""
    out = np.full(_SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, found.size, 256):
        np.minimum(out, np.multiply.outer(_FACTORS, found[at : at + 256]).min(axis=1), out=out)
    return out


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Bitmap with a bit flipped for each sample, as 64-bit numbers."""
    slots = (mix(samples + _FACTORS) % np.uint64(_BITS)).astype(np.int64)
    return np.packbits(np.bincount(slots, minlength=_BITS).astype(np.uint8) & 1).view(np.uint64)


def band_keys(samples: np.ndarray) -> np.ndarray:
    """A hash of each band and its samples."""
    rows = samples[: _BANDS * _BAND].reshape(_BANDS, _BAND)
    keys = _FACTORS[:_BANDS].copy()
    for k in range(_BAND):
        keys = mix(keys + rows[:, k])
    return keys.view(np.int64)


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], list[int | None]]]:
    """Batches with each row's distinct shingles and a 64-bit hash of them (none without words)."""
    for batch in small_batches(batches):
        words, at = word_hashes(batch["text"])
        found = [shingle_set(words[at[i] : at[i + 1]], width) for i in range(batch.num_rows)]
        yield batch, found, [set_hash(s) if s.size else None for s in found]


def linked(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all of 0..count-1 that ``near`` connects; it is only asked about those not linked yet."""
    rest, links = np.arange(count), []
    while rest.size:
        waiting, rest = [int(rest[0])], rest[1:]
        while waiting and rest.size:
            i = waiting.pop()
            hit = near(i, rest)
            if hit.any():
                found = rest[hit].tolist()
                links += [(i, j) for j in found]
                waiting += found
                rest = rest[~hit]
    return links


def _alike(sketches: np.ndarray, sizes: np.ndarray, a: np.ndarray | int, b: np.ndarray, percent: int) -> np.ndarray:
    close = np.bitwise_count(sketches[a] ^ sketches[b]).sum(axis=1) <= _DIFFERENT
    return close & (100 * np.minimum(sizes[a], sizes[b]) >= percent * np.maximum(sizes[a], sizes[b]))


def _bucket_links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links within buckets, from rows sorted by bucket and node."""
    for (bucket, node, size, sketch), cut in _buckets(batches):
        starts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
        counts = np.diff(np.append(starts, bucket.size))
        a = starts[counts == 2]
        a = a[_alike(sketch, size, a, a + 1, percent)]
        links = [np.stack([a, a + 1], axis=1)]
        for at, n in zip(starts[counts > 2].tolist(), counts[counts > 2].tolist(), strict=True):
            if bucket[at] == cut:
                links.append(np.stack([np.full(n - 1, at), np.arange(at + 1, at + n)], axis=1))
            else:
                own, sizes = sketch[at : at + n], size[at : at + n]
                found = linked(n, lambda i, rest, own=own, sizes=sizes: _alike(own, sizes, i, rest, percent))
                links.append(np.array(found, np.int64).reshape(-1, 2) + at)
        pairs = np.concatenate(links)
        yield pa.RecordBatch.from_arrays([pa.array(node[pairs[:, 0]]), pa.array(node[pairs[:, 1]])], ["a", "b"])


def _shared_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows (bucket, node) of buckets with several nodes, from rows sorted by both."""
    for (bucket, node), _ in _buckets(batches):
        same = bucket[1:] == bucket[:-1]
        shared = np.append(same, False) | np.insert(same, 0, False)
        yield pa.RecordBatch.from_arrays([pa.array(bucket[shared]), pa.array(node[shared])], ["bucket", "node"])


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], int | None]]:
    """Columns of whole buckets, each node once. One too large comes in pieces that share its first node, with its key."""
    held: list[np.ndarray] = []
    cut = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [c.to_numpy() for c in batch.columns if pa.types.is_integer(c.type)]
        if "sketch" in batch.schema.names:
            columns.append(np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint64).reshape(batch.num_rows, -1))
        columns = [np.concatenate(x) for x in zip(held, columns, strict=True)] if held else columns
        new = np.ones(columns[0].size, bool)
        new[1:] = (columns[0][1:] != columns[0][:-1]) | (columns[1][1:] != columns[1][:-1])
        columns = [c[new] for c in columns]
        last = int(np.searchsorted(columns[0], columns[0][-1]))
        if last:
            yield [c[:last] for c in columns], cut
        held = [c[last:] for c in columns]
        if held[0].size > _BUCKET:
            cut = int(held[0][0])
            yield held, cut
            held = [np.concatenate([c[:1], c[-1:]]) for c in held]  # the last node may come again
    if held:
        yield held, cut


def similar_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets with a Jaccard similarity of at least ``percent`` / 100."""
    sizes = np.array([s.size for s in sets])
    at = np.concatenate(([0], np.cumsum(sizes)))
    distinct, ids = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.zeros(distinct.size, np.int32)
    held, flat = np.arange(len(sets)), ids

    def near(i: int, rest: np.ndarray) -> np.ndarray:
        nonlocal held, flat
        if rest.size < held.size:
            flat = flat[np.repeat(np.isin(held, rest, assume_unique=True), sizes[held])]
            held = rest
        own[ids[at[i] : at[i + 1]]] = 1
        both = np.add.reduceat(own[flat], np.cumsum(sizes[rest]) - sizes[rest])
        own[ids[at[i] : at[i + 1]]] = 0
        return 100 * both >= percent * (sizes[rest] + sizes[i] - both)

    return linked(len(sets), near)


#: Finds links between the sets of a list, as :func:`similar_links` does.
Similar = Callable[[list[np.ndarray], int], list[tuple[int, int]]]


def _full_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """Shingles of the sets in ``nodes``, with its columns. A set may come several times, from several tasks."""
    shared = docs.sparkSession.sparkContext.broadcast(node_filter(nodes))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, wanted = set(), shared.value
        for _, found, names in _sets(batches, width):
            rows = {}
            for s, node in zip(found, names, strict=True):
                if node is not None and node not in seen and passes(wanted, node):
                    seen.add(node)
                    rows[node] = s.tobytes()
            yield pa.RecordBatch.from_arrays([pa.array(rows.keys(), pa.int64()), pa.array(rows.values(), pa.binary())], ["node", "shingles"])

    return docs.select("text").mapInArrow(sets, "node long, shingles binary").join(nodes, "node")


def _tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[int, tuple]]:
    """Rows of each task by node: shingles, part and whether it is a query. Rows are sorted by task."""
    task, rows = None, {}
    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("task", "node", "shingles", "part", "query")), strict=True):
            if row[0] != task and rows:
                yield rows
                rows = {}
            task = row[0]
            rows[row[1], row[4]] = (np.frombuffer(row[2], np.uint64), row[3])
    if rows:
        yield rows


def _compare(placed: DataFrame, links: Callable[[dict], list[tuple[int, int]]]) -> DataFrame:
    """Apply ``links`` to the rows of each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _tasks(batches):
            found = np.array(links(rows), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    rows = placed.select("task", "node", "shingles", "part", "query")
    return rows.repartition("task").sortWithinPartitions("task").mapInArrow(run, "a long, b long")


def _block_links(docs: DataFrame, clusters: DataFrame, width: int, percent: int, similar: Similar) -> DataFrame:
    """Exact links within clusters. Those of a cluster above the size of a block hold within its blocks only, each of
    which also has the same few sets of the whole cluster, its pivots."""

    def within(rows: dict) -> list[tuple[int, int]]:
        nodes = [node for node, _ in rows]
        return [(nodes[i], nodes[j]) for i, j in similar([s for s, _ in rows.values()], percent)]

    pivot = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("node", F.lit(1)), F.greatest(F.lit(1), F.expr(f"members div {_PIVOTS}"))) == 0)
    own = F.array(F.pmod(F.xxhash64("node"), "blocks"))
    places = F.explode(F.when(pivot, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(own)).alias("block")
    placed = _full_sets(docs, clusters, width).select("*", places)
    placed = placed.withColumns({"task": F.xxhash64("cluster", "block"), "part": F.lit(0).cast("long"), "query": F.lit(False)})
    return _compare(placed, within)


def _links_across(docs: DataFrame, clusters: DataFrame, links: DataFrame, width: int, percent: int) -> DataFrame:
    """Exact links between blocks of large clusters that :func:`_block_links` leaves unconnected.

    The sets connected to most others of their cluster need no comparison with each other. Those outside are compared
    with the whole cluster, block by block.
    """
    parts = connected_components(links).withColumnRenamed("component", "part")
    large = clusters.where("blocks > 1").join(parts, "node", "left").withColumn("part", F.coalesce("part", "node"))
    large = write_table(large, "cluster_parts")
    main = large.groupBy("cluster", "part").agg(F.count("*").alias("n")).groupBy("cluster").agg(F.max(F.struct("n", "part"))["part"].alias("main"))
    outside = large.join(main, "cluster").where("part != main")
    turns = outside.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / _BLOCK).alias("turns"))
    large = write_table(large.join(turns, "cluster").join(main, "cluster"), "cluster_parts")

    def across(rows: dict) -> list[tuple[int, int]]:
        residents = [(node, *row) for (node, query), row in rows.items() if not query]
        if not residents:
            return []
        nodes, sets, parts = (list(x) for x in zip(*residents, strict=True))
        sizes, parts = np.array([s.size for s in sets]), np.array(parts)
        values = np.concatenate(sets)
        found = []
        for (node, query), (own, part) in rows.items():
            if query:
                both = np.add.reduceat(np.isin(values, own).astype(np.int64), np.cumsum(sizes) - sizes)
                hits = np.flatnonzero((100 * both >= percent * (sizes + own.size - both)) & (parts != part))
                found += [(node, nodes[hits[k]]) for k in np.unique(parts[hits], return_index=True)[1]]  # one for each part
        return found

    sets = _full_sets(docs, large, width)
    block, turn = F.pmod(F.xxhash64("node"), "blocks"), F.pmod(F.xxhash64("node"), "turns")
    every = {c: F.explode(F.sequence(F.lit(0).cast("long"), F.col(c) - 1)) for c in ("blocks", "turns")}
    residents = sets.select("*", block.alias("block"), every["turns"].alias("turn"), F.lit(False).alias("query"))
    queries = sets.where("part != main").select("*", every["blocks"].alias("block"), turn.alias("turn"), F.lit(True).alias("query"))
    return _compare(residents.union(queries).withColumn("task", F.xxhash64("cluster", "block", "turn")), across)


def cluster_links(docs: DataFrame, clusters: DataFrame, nodes: DataFrame, width: int, percent: int, similar: Similar = similar_links) -> DataFrame:
    """Exact links that connect all similar sets of each cluster.

    ``clusters`` has the columns node and cluster, ``nodes`` has node and n_shingles.
    """
    clusters = clusters.join(nodes.select("node", "n_shingles"), "node")
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / _BLOCK).alias("blocks"), F.count("*").alias("members"))
    clusters = write_table(clusters.join(sizes, "cluster"), "clusters")
    links = write_table(_block_links(docs, clusters, width, percent, similar), "links")
    if not clusters.where("blocks > 1").isEmpty():
        links = links.union(_links_across(docs, clusters, links, width, percent))
    return links


def near_duplicates(docs: DataFrame, width: int = 4, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` / 100 (80 or more) of their shingles.

    Returns doc_id, n_shingles (distinct runs of ``width`` words), component_id (the smallest doc_id reachable by links)
    and kept, which is true for the row that gives its group the id. Words are parted by ASCII white space, with A-Z as
    a-z; fewer than ``width`` words are one shingle. Documents without words, or with a null text, have no shingles and
    stand alone. Rows that repeat an id are returned each. A row without an id never gives its group one, and is only
    kept if no row of its group has an id.
    """
    if percent < 80:
        raise ValueError("bands and sketches are made for similarities of 80 percent or more")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch, found, nodes in _sets(batches, width):
            buckets, sketches = [], []
            for s, node in zip(found, nodes, strict=True):
                first = node is not None and node not in seen
                seen.add(node)
                samples = minhashes(s) if first else None
                buckets.append(band_keys(samples) if first else None)
                sketches.append(odd_sketch(samples).tobytes() if first else None)
            columns = [batch["doc_id"], pa.array(nodes, pa.int64()), pa.array([s.size for s in found], pa.int64())]
            columns += [pa.array(buckets, pa.list_(pa.int64())), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "node", "n_shingles", "buckets", "sketch"])

    kind = "doc_id long, node long, n_shingles long, buckets array<long>, sketch binary"
    rows = write_table(docs.mapInArrow(describe, kind), "sketches")
    nodes = rows.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first"), F.max("n_shingles").alias("n_shingles"))
    # most buckets have one node only: the sketches travel just to the others
    banded = rows.where("sketch is not null").select(F.explode("buckets").alias("bucket"), "node")
    banded = banded.repartition("bucket").sortWithinPartitions("bucket", "node").mapInArrow(_shared_buckets, "bucket long, node long")
    sketches = rows.where("sketch is not null").groupBy("node").agg(F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch"))
    banded = banded.join(sketches, "node").select("bucket", "node", "size", "sketch").repartition("bucket").sortWithinPartitions("bucket", "node")
    clusters = connected_components(banded.mapInArrow(lambda b: _bucket_links(b, percent), "a long, b long")).withColumnRenamed("component", "cluster")
    links = cluster_links(docs, clusters, nodes, width, percent)
    groups = nodes.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    found = write_table(groups.join(least, "component").select("node", "component_id"), "components")
    out = salted_join(rows.select("doc_id", "node", "n_shingles"), found, "node")
    own = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
