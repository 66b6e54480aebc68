"""Removal of lines that many documents repeat, such as menus, notices and licence text."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterwise.llm.words import free_name, small_batches
from meterwise.operators.joins import salted_join
from meterwise.sources.sinks import write_table

_SPACE = b" \t\n\x0b\x0c\r"
#: Rows of one line that a task joins, and the most lines that are spread over several tasks.
_TASK_ROWS, _HOT_LINES = 1_000_000, 10_000


def _line_key(line: str, min_chars: int) -> bytes | None:
    """A 128-bit hash of the line without outer white space and with A-Z in lower case; none if it is short."""
    bare = line.encode().strip(_SPACE).lower()
    if len(bare) < min_chars or (len(bare) < 4 * min_chars and len(bare.decode()) < min_chars):
        return None
    return xxhash.xxh3_128_digest(bare)


def drop_repeated_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40, names: tuple[str, str] = ("n_lines", "n_dropped")) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents, except in the one with the largest doc_id.

    Lines compare without outer white space and with A-Z as a-z; those under ``min_chars`` characters always stay.
    Returns the columns of ``docs`` with the text that is left, and the number of lines before and of those dropped
    under ``names``, which replace columns of these names. Null text stays null and counts as one empty line. Rows with equal ids are one document,
    and so are all rows with a null id, which rank below every other.
    """
    kept = [f for f in docs.schema if f.name not in names]
    docs = docs.select(*(F.col(f"`{f.name}`") for f in kept))
    doc, drop = (free_name(docs.columns, c) for c in ("_doc", "_drops"))
    owner = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            lines, owners = [], []
            for number, text in zip(batch["_doc"].to_pylist(), batch["text"], strict=True):
                found = {_line_key(x, min_chars) for x in (text.as_py() or "").split("\n")} - {None}
                lines += found
                owners += [number] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.binary()), pa.array(owners, pa.int64())], ["line", "_doc"])

    lines = docs.select(owner.alias("_doc"), "text").mapInArrow(keys, "line binary, _doc long")
    lines = write_table(lines, "line_keys")
    repeated = (
        lines.groupBy("line")
        .agg(F.count_distinct("_doc").alias("n"), F.max("_doc").alias("last"))
        .where(F.col("n") >= min_docs)
    )
    repeated = write_table(repeated, "repeated_lines")
    # a line may stand in a third of all documents, so its rows are spread over several tasks
    hot = repeated.orderBy(F.desc("n"), "line").limit(_HOT_LINES).where(F.col("n") > _TASK_ROWS)
    hot = hot.select("line", F.ceil(F.col("n") / _TASK_ROWS).cast("int").alias("_salts"))
    drops = (
        salted_join(lines, repeated, "line", "inner", hot=hot)
        .where(F.col("_doc") != F.col("last"))
        .groupBy(F.col("_doc").alias(doc))
        .agg(F.collect_set("line").alias(drop))  # at most the lines of one document
    )
    schema = T.StructType([*kept, *(T.StructField(c, T.LongType()) for c in names)])

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts, before, dropped = [], [], []
            for text, drops in zip(batch["text"], batch[drop], strict=True):
                text, drops = text.as_py(), set(drops.as_py() or ())
                lines = (text or "").split("\n")
                left = [x for x in lines if _line_key(x, min_chars) not in drops] if drops else lines
                texts.append("\n".join(left) if drops else text)
                before.append(len(lines))
                dropped.append(len(lines) - len(left))
            columns = [pa.array(texts, batch["text"].type) if f.name == "text" else batch[f.name] for f in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(before, pa.int64()), pa.array(dropped, pa.int64())], schema.names)

    return docs.withColumn(doc, owner).join(drops, doc, "left").drop(doc).mapInArrow(rebuild, schema)


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, those dropped, and the SHA-256 of the text that is left."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", digest)
