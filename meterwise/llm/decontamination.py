"""Finding benchmark passages in training documents with spaced seeds.

A seed hashes a window of words but leaves some positions out, so a passage is found even where words were replaced.
Documents whose seeds meet those of a benchmark item are then compared with it word by word around each hit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.words import free_name, mix, word_hashes

#: Positions that count (1) in a window of words. However the words replaced in a passage lie, at least one mask fits
#: between them, for all passages of eight words or more that ``find_benchmark_passages`` accepts by default.
MASKS = ("11111", "111011", "1001111", "11010011", "11010101", "1100001011")
#: Words compared before a hit, and in all. A passage of 36 words or more has a half that counts by itself, so the
#: shortest one around a hit has at most 35 words, at least five of them from the hit on.
_BEFORE, _REACH = 30, 65
#: Items with fewer words prove nothing.
_SHORTEST = 8
#: Words hashed in one go; keeps the working arrays inside the processor's cache.
_CHUNK = 1 << 15
#: Bits of the filter that documents are checked against first.
_FILTER_BITS = 1 << 24


def _seeds(words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Span of a mask, start positions and hashes of all masked windows."""
    for start in range(0, words.size, _CHUNK):
        for k, mask in enumerate(MASKS):
            count = min(_CHUNK, words.size - start - len(mask) + 1)
            if count > 0:
                total = np.full(count, k, np.uint64)
                for i in (i for i, c in enumerate(mask) if c == "1"):
                    total = total * np.uint64(0x9E3779B97F4A7C15) + words[start + i : start + i + count]
                yield len(mask), np.arange(start, start + count), mix(total)


def _around(words: np.ndarray, at: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Short hashes of the words around each position; 0 outside its text, which goes from ``first`` to ``end``."""
    places = at[:, None] + np.arange(-_BEFORE, _REACH - _BEFORE)
    short = (words[np.clip(places, 0, words.size - 1)] >> np.uint64(33)).astype(np.uint32) + np.uint32(1)
    return np.where((places >= first[:, None]) & (places < end[:, None]), short, np.uint32(0))


def _bits(keys: np.ndarray) -> np.ndarray:
    return np.stack([keys & np.uint64(_FILTER_BITS - 1), keys >> np.uint64(32) & np.uint64(_FILTER_BITS - 1)]).astype(np.int64)


def _hits(table: DataFrame, key: str, shortest: int = 0, keep: object = None) -> DataFrame:
    """Rows (owner, seed, around, n_words) of the seeds of all texts; with ``keep``, only of those in that filter."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = keep.value if keep is not None else None
        for batch in batches:
            words, starts = word_hashes(batch["text"])
            for span, at, seeds in _seeds(words):
                if wanted is not None:
                    a, b = _bits(seeds)
                    found = (wanted[a >> 3] >> (a & 7).astype(np.uint8)) & (wanted[b >> 3] >> (b & 7).astype(np.uint8)) & 1 > 0
                    at, seeds = at[found], seeds[found]
                row = np.searchsorted(starts, at, "right") - 1
                inside = (at + span <= starts[row + 1]) & (starts[row + 1] - starts[row] >= shortest)
                at, seeds, row = at[inside], seeds[inside], row[inside]
                if at.size:
                    first, end = starts[row], starts[row + 1]
                    around = pa.py_buffer(_around(words, at, first, end).tobytes())
                    around = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * _REACH), at.size, [None, around])
                    yield pa.RecordBatch.from_arrays(
                        [batch[key].take(pa.array(row)), pa.array(seeds.view(np.int64)), around.cast(pa.binary()), pa.array(end - first)],
                        [key, "seed", f"{key}_around", f"{key}_words"],
                    )

    return table.select(F.col(key).cast("long"), F.lower("text").alias("text")).mapInArrow(
        emit, f"{key} long, seed long, {key}_around binary, {key}_words long"
    )


def _filter(seeds: DataFrame) -> np.ndarray:
    """A Bloom filter of the seeds with two bits each; its size is fixed, whatever the benchmark's."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.unique(_bits(batch["seed"].to_numpy().view(np.uint64)))
            yield pa.RecordBatch.from_pydict({"byte": bits >> 3, "bits": np.left_shift(1, bits & 7)})

    packed = seeds.select("seed").mapInArrow(pack, "byte long, bits long").groupBy("byte").agg(F.bit_or("bits"))
    table = np.zeros(_FILTER_BITS // 8, np.uint8)
    for byte, bits in packed.toLocalIterator():
        table[byte] = bits
    return table


def overlap(doc: np.ndarray, item: np.ndarray, min_share: float) -> np.ndarray:
    """For rows of aligned words: the most equal words in any stretch where they make up at least ``min_share``."""
    same = np.zeros((doc.shape[0], doc.shape[1] + 1), np.int16)
    np.cumsum((doc == item) & (doc != 0), axis=1, out=same[:, 1:])
    best = np.zeros(doc.shape[0], np.int64)
    for length in range(1, same.shape[1]):
        most = (same[:, length:] - same[:, :-length]).max(axis=1)
        best = np.where(most >= min_share * length, np.maximum(best, most), best)
    return best


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, min_words: int = 12, min_share: float = 0.7) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds a passage of: doc_id, item_id, same_words.

    A passage is a stretch of an item with at least ``min_share`` of its words equal, in the same places. It counts with
    ``min_words`` equal words, or with all of a shorter item's, less one in five. All such passages are found; with
    lower limits than the default ones, some can be missed. Words are parted by ASCII white space and compare in lower
    case. ``same_words`` looks at up to 65 words. Items of fewer than 8 words are not looked for. Null texts match
    nothing, and so do rows with a null id; repeated rows give one result.
    """
    spark = docs.sparkSession
    seeds = _hits(benchmark.where("item_id is not null"), "item_id", _SHORTEST)
    wanted = spark.sparkContext.broadcast(_filter(seeds))
    found = _hits(docs.where("doc_id is not null"), "doc_id", keep=wanted).join(seeds, "seed")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, item = (
                np.frombuffer(b"".join(batch[c].to_pylist()), np.uint32).reshape(-1, _REACH) for c in ("doc_id_around", "item_id_around")
            )
            same = overlap(doc, item, min_share)
            size = batch["item_id_words"].to_numpy()
            good = pa.array(same >= np.minimum(min_words, np.ceil(0.8 * size)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["item_id"], pa.array(same)], ["doc_id", "item_id", "same_words"]).filter(good)

    pairs = found.mapInArrow(verify, "doc_id long, item_id long, same_words long")
    return pairs.groupBy("doc_id", "item_id").agg(F.max("same_words").alias("same_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    name = free_name(docs.columns, "_found")
    found = find_benchmark_passages(docs, benchmark).select(F.col("doc_id").alias(name)).distinct()
    return docs.join(found, F.col("doc_id") == F.col(name), "left_anti")


def document_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return find_benchmark_passages(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
