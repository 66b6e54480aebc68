"""Short codes for vectors: product quantisation whose codebooks are learned by Lloyd's algorithm on resident members.

A vector is cut into parts, and each part is replaced by the number of the nearest entry in its position's codebook.
While the codebooks are learned, a part lives with its owner: rows are partitioned by position, entry and a salt, so a
popular entry has several owners. In each round, owners assign their members anew. Only the parts that change their
entry move, in one shuffle, and an entry's totals change by the parts that left and arrived; all others stay where
they are and are never written again. Which rows of an owner's files have left follows from the codebooks since they
were written, so a lost task is repeated from files and codebooks alone.

All values are integers, so every sum is exact and any partitioning gives the same codebooks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.operators.joins import has_at_most, salted_join
from meterwise.session import new_table_path
from meterwise.sources.sinks import write_table

#: Parts that an owner holds at most when a single entry has them all.
_MEMBERS = 500_000
#: Larger components (as integers) are left out: their squared errors could exceed 64 bits.
_LARGEST = 1 << 28
#: Rows compared with a codebook at once.
_ROWS = 1 << 14
_MEMBER = "placed int, position int, origin int, entry int, salt int, part binary, n long"


def integer_vectors(table: DataFrame, vector: str, scale: int, parts: int) -> DataFrame:
    """The table's usable rows with ``vector`` as integers, floor(scale * x).

    Left out are vectors that are null or empty, hold null, NaN or infinite components or such that exceed 2^28 as
    integers, or can't be cut into ``parts`` equal parts.
    """
    x = F.col(vector)
    fits = F.forall(x, lambda v: F.coalesce(F.abs(v.cast("double")) * scale < _LARGEST, F.lit(False)))
    usable = table.where(x.isNotNull() & (F.size(x) > 0) & (F.size(x) % parts == 0) & fits)
    return usable.withColumn(vector, F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("int")))


def nearest(rows: np.ndarray, book: np.ndarray) -> np.ndarray:
    """The index of the nearest entry for each row; ties go to the lower index."""
    out = np.zeros(len(rows), np.int64)
    for at in range(0, len(rows), _ROWS):
        block = rows[at : at + _ROWS].astype(np.int64)
        distance = np.stack([((block - entry) ** 2).sum(axis=1) for entry in book], axis=1)
        out[at : at + _ROWS] = distance.argmin(axis=1)
    return out


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False)).astype(np.int32)


def _place(books: np.ndarray, salts: int) -> Callable:
    """First placement: each vector's parts with their nearest entries; equal parts of a batch count as one row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for position, part in enumerate(np.split(_matrix(batch[0]), len(books), axis=1)):
                    rows, counts = np.unique(part, axis=0, return_counts=True)
                    yield _members(0, position, np.full(len(rows), -1), nearest(rows, books[position]), rows, counts, salts)

    return run


def _members(placed: int, position: int, origin: np.ndarray, entry: np.ndarray, rows: np.ndarray, n: np.ndarray, salts: int) -> pa.RecordBatch:
    salt = rows.astype(np.int64) @ np.arange(1, 2 * rows.shape[1], 2) % salts  # equal parts share an owner
    same = np.full(len(rows), placed, np.int32), np.full(len(rows), position, np.int32)
    numbers = [pa.array(x, pa.int32()) for x in (*same, origin, entry, salt)]
    data = pa.array([r.tobytes() for r in np.ascontiguousarray(rows, np.int32)], pa.binary())
    return pa.RecordBatch.from_arrays([*numbers, data, pa.array(n, pa.int64())], [c.split()[0] for c in _MEMBER.split(", ")])


def _by_owner_and_file(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Members of each batch by the round that placed them and their position: both, entries, parts, counts and origins."""
    for batch in batches:
        placed, position, entry, n, origin = (batch[c].to_numpy() for c in ("placed", "position", "entry", "n", "origin"))
        if not batch.num_rows:
            continue
        rows = np.frombuffer(b"".join(batch["part"].to_pylist()), np.int32).reshape(batch.num_rows, -1)
        for at, where in np.unique(np.stack([placed, position], axis=1), axis=0).tolist():
            own = (placed == at) & (position == where)
            yield at, where, entry[own], rows[own], n[own], origin[own]


def _leavers(history: list[np.ndarray], salts: int) -> Callable:
    """Members that the latest codebooks give another entry, except for those that had left before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for placed, position, entry, rows, n, _ in _by_owner_and_file(batches):
            now = nearest(rows, history[-1][position])
            moved = now != entry
            for books in history[placed + 1 : -1]:
                at = np.flatnonzero(moved)
                moved[at] = nearest(rows[at], books[position]) == entry[at]
            if moved.any():
                yield _members(len(history) - 1, position, entry[moved], now[moved], rows[moved], n[moved], salts)

    return run


def _changes(shape: tuple[int, int, int]) -> Callable:
    """What arrived less what left, summed over a task: a row for each position, entry and component (the last: count)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((*shape[:2], shape[2] + 1), np.int64)
        for _, position, entry, rows, n, origin in _by_owner_and_file(batches):
            sums = np.concatenate([rows * n[:, None], n[:, None]], axis=1)
            np.add.at(total[position], entry, sums)
            left = origin >= 0
            np.subtract.at(total[position], origin[left], sums[left])
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int64()), pa.array(total.ravel()[slots], pa.int64())], ["slot", "value"])

    return run


def learn_codebooks(vectors: DataFrame, key: str, vector: str, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks for each part position: an integer array of position, entry and component.

    ``vectors`` come from :func:`integer_vectors` and have one length. The codebooks start as the parts of the rows with
    the smallest keys (ties by vector, null keys last); with fewer rows than ``entries`` they are shorter. An entry
    without members stays as it is. Learning ends early once no part moves.
    """
    spark = vectors.sparkSession
    first = vectors.orderBy(F.col(key).asc_nulls_last(), vector).select(vector).limit(entries).collect()
    books = np.array([r[0] for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    salts = -(-vectors.count() // _MEMBERS)
    totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
    history, files = [books], []
    for _ in range(rounds):
        if not files:
            moved = vectors.select(vector).mapInArrow(_place(books, salts), _MEMBER)
        else:
            moved = spark.read.schema(_MEMBER).parquet(*files).mapInArrow(_leavers(history, salts), _MEMBER)
        path = new_table_path(spark, "members")
        moved = write_table(moved.repartition("position", "entry", "salt"), "members", path)
        changes = moved.mapInArrow(_changes(books.shape), "slot long, value long").groupBy("slot").agg(F.sum("value")).collect()  # as many as the codebooks have
        if not changes and moved.isEmpty():
            break
        files.append(path)
        for slot, value in changes:
            totals.ravel()[slot] += value
        sums, counts = totals[..., :-1], totals[..., -1:]
        books = np.where(counts > 0, sums // np.maximum(counts, 1), history[-1])
        history.append(books)
    return history[-1]


def encode_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> DataFrame:
    """Codes of all usable vectors (see :func:`integer_vectors`), with codebooks learned from these.

    Returns the key, ``code`` (two hex digits for each part), ``error`` (the squared distance from the entries, summed
    over the parts), ``label_error`` (the error summed over all rows with an equal label, null being one) and
    ``codebooks_sha256``, a hash of all entries. Rows that repeat a key count and are returned each. Vectors of another
    length than the first one by key are left out; a table without usable vectors gives no rows.
    """
    rows = table.select(F.col(key).alias("id"), F.to_json(F.struct(F.col(label).alias("k"))).alias("label"), F.col(vector).alias("vector"))
    rows = integer_vectors(rows, "vector", scale, parts)
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").select(F.size("vector")).first()
    rows = rows.where(F.size("vector") == (first[0] if first else 0))
    books = learn_codebooks(rows, "id", "vector", parts, entries, rounds) if first else np.zeros((parts, 0, 0), np.int64)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes, errors = [], np.zeros(batch.num_rows, np.int64)
                for part, book in zip(np.split(_matrix(batch["vector"]), parts, axis=1), books, strict=True):
                    codes.append(nearest(part, book))
                    errors += ((part - book[codes[-1]]) ** 2).sum(axis=1)
                texts = [bytes(c).hex() for c in np.stack(codes, axis=1).astype(np.uint8)]
                yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], pa.array(texts), pa.array(errors)], ["id", "label", "code", "error"])

    kind = rows.schema["id"].dataType.simpleString()
    coded = write_table(rows.mapInArrow(encode, f"id {kind}, label string, code string, error long"), "vector_codes")
    sums = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    found = coded.join(F.broadcast(sums), "label") if has_at_most(sums, 1_000_000) else salted_join(coded, sums, "label")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return found.select(F.col("id").alias(key), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings."""
    return encode_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
