"""Language identification with Bloom filters whose positions hold one bit per language."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterwise.llm.words import mix, small_batches
from meterwise.sources.sinks import write_table

#: Bytes in an n-gram; n-grams are packed into one integer.
_WIDTH = 5
#: Text looked at in one go, in bytes.
_PIECE = 1 << 19

_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[:128] = 32
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)


def _grams(text: str | None) -> Iterator[np.ndarray]:
    """All n-grams of a text over letters and single spaces, as packed integers."""
    data = np.frombuffer(f"  {text or ''}  ".encode(), np.uint8)
    for at in range(0, data.size - _WIDTH + 1, _PIECE):
        folded = _FOLD[data[at : at + _PIECE + _WIDTH - 1]]
        keep = np.ones(folded.size, bool)
        keep[1:] = (folded[1:] != 32) | (folded[:-1] != 32)
        folded = folded[keep]
        count = max(0, folded.size - _WIDTH + 1)
        packed = np.zeros(count, np.uint64)
        for k in range(_WIDTH):
            packed = (packed << np.uint64(8)) | folded[k : k + count]
        yield packed


def _positions(grams: np.ndarray, size: int, hashes: int) -> Iterator[np.ndarray]:
    spread = mix(grams)
    for k in range(hashes):
        yield ((spread >> np.uint64(32 * (k % 2))) * np.uint64(2 * k + 1) & np.uint64(size - 1)).astype(np.int64)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit ``i % 64`` of ``slots[i // 64, p]`` is set where position ``p`` belongs to an n-gram of ``languages[i]``."""

    languages: list[str]
    slots: np.ndarray
    hashes: int
    false_rate: np.ndarray  # share of foreign n-grams that each language's filter lets through
    usual: int  # the language most often seen, for texts without any n-gram

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with most n-grams of the text beyond those expected by chance, and their share."""
        if not self.languages or not text or not (any("a" <= c <= "z" for c in text[:99].lower()) or any(map(str.isalpha, text))):
            return "und", 0.0
        total, hits = 0, np.zeros(len(self.languages))
        for grams in _grams(text):
            places = list(_positions(grams, self.slots.shape[1], self.hashes))
            total += grams.size
            for first, slots in zip(range(0, hits.size, 64), self.slots, strict=True):
                masks = functools.reduce(np.bitwise_and, (slots[at] for at in places))
                own = hits[first : first + 64]
                own += [np.count_nonzero(masks & masks.dtype.type(1 << i)) for i in range(own.size)]
        if not total:
            return self.languages[self.usual], 0.0
        shares = np.clip((hits / total - self.false_rate) / (1 - self.false_rate), 0, 1)
        best = int(shares.argmax()) if shares.any() else self.usual
        return self.languages[best], float(shares[best])


def gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct n-grams (lang, gram, n) of rows with text and lang, in pieces, as each byte of text may take 75 bytes here."""
    for batch in small_batches(batches, most=1 << 21):
        for lang in set(batch["lang"].to_pylist()):
            texts = batch.filter(pa.compute.equal(batch["lang"], lang))["text"]
            found = [g for text in texts for g in _grams(text.as_py())]
            if sum(g.size for g in found):
                grams, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_pydict(
                    {"lang": [lang] * grams.size, "gram": grams.astype(np.int64), "n": counts.astype(np.int64)}
                )


def fit_language_filters(
    labelled: DataFrame, max_docs: int = 20_000, min_share: float = 3e-5, slots: int = 1 << 20, hashes: int = 2
) -> LanguageFilters:
    """Learn one filter per language from rows with text and lang; others are passed over.

    Fitted on about ``max_docs`` distinct texts of each language, those with the smallest hashes, or all if there are
    fewer. A filter holds the n-grams that make up at least ``min_share`` of all n-grams in its language. Without
    any language with text, the filters know none and predict ``und``.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    rows = rows.withColumn("at", F.xxhash64("text"))
    # hashes are spread evenly, so the share of them below a bound gives the number of texts without sorting any
    bound = ((max_docs / F.approx_count_distinct("at", 0.02) - 0.5) * 2.0**64).alias("bound")
    sizes = rows.groupBy("lang").agg(bound, F.sum(F.octet_length("text")).alias("size")).collect()
    bounds = labelled.sparkSession.createDataFrame([(r.lang, r.bound) for r in sizes], "lang string, bound double")
    rows = rows.join(F.broadcast(bounds), "lang").where("at <= bound").dropDuplicates(["lang", "at"])

    counts = rows.select("text", "lang").mapInArrow(gram_counts, "lang string, gram long, n long")
    counts = write_table(counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "language_grams")
    # at most 1 / min_share n-grams of a language qualify, so what is collected is bounded
    per_lang = (
        counts.groupBy("lang")
        .agg(F.sum("n").alias("total"))
        .join(counts, "lang")
        .where(F.col("n") >= F.col("total") * min_share)
        .groupBy("lang", "total")
        .agg(F.collect_list("gram").alias("grams"))
        .orderBy("lang")
        .collect()
    )
    if not per_lang:
        return LanguageFilters([], np.zeros((0, slots), np.uint8), hashes, np.zeros(0), 0)
    kind = next(k for k in (np.uint8, np.uint16, np.uint32, np.uint64) if np.dtype(k).itemsize * 8 >= min(len(per_lang), 64))
    table = np.zeros((-(-len(per_lang) // 64), slots), kind)
    for i, row in enumerate(per_lang):
        for at in _positions(np.array(row.grams, np.int64).astype(np.uint64), slots, hashes):
            table[i // 64, at] |= kind(1 << i % 64)
    filled = np.array([np.count_nonzero(table[i // 64] & kind(1 << i % 64)) / slots for i in range(len(per_lang))])
    size = {r.lang: r["size"] for r in sizes}
    usual = max(range(len(per_lang)), key=lambda i: size[per_lang[i].lang])
    return LanguageFilters([r.lang for r in per_lang], table, hashes, filled**hashes, usual)


def predict_language(docs: DataFrame, filters: LanguageFilters, names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """Add the language and its score (0 to 1) to ``docs`` under ``names``, replacing columns of these names.

    Only ``text`` is looked at. Null text and text without a letter give ``und`` with score 0.
    """
    kept = [f for f in docs.schema if f.name not in names]
    schema = T.StructType([*kept, T.StructField(names[0], T.StringType()), T.StructField(names[1], T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(filters)  # a fixed number of slots

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in small_batches(batches):
            found = [model.predict(text.as_py()) for text in batch["text"]]
            columns = [batch[f.name] for f in kept]
            columns += [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select(*(F.col(f"`{f.name}`") for f in kept)).mapInArrow(predict, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    filters = fit_language_filters(docs.where(~held_out))
    return predict_language(docs.select("doc_id", held_out.alias("held_out"), "text"), filters).drop("text")
