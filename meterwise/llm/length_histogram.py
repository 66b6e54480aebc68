"""Exact histogram of document lengths in tokens, which answers every question about context limits."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.llm.encoding import default_tokenizer, word_encoder
from meterwise.sources.sinks import write_table

#: Lengths summed together before the suffix sums run over the whole range.
_BLOCK = 4096


def length_histogram(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """One row per occurring length, with sums over all documents at least that long.

    Columns: n_tokens, docs, docs_at_least, tokens_at_least, truncated_tokens (all tokens left when every document
    is cut to n_tokens) and share_at_most (of documents up to this length). Null and empty texts have length 0;
    repeated rows all count; no rows give no rows.
    """
    tokenizer = tokenizer or default_tokenizer()

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, found = word_encoder(tokenizer), Counter()
        for batch in batches:
            found.update(encoder.count(text.as_py()) for text in batch["text"])
        yield pa.RecordBatch.from_pydict(
            {"n_tokens": pa.array(found.keys(), pa.int64()), "docs": pa.array(found.values(), pa.int64())}
        )

    counts = docs.select(F.col("text").cast("string")).mapInArrow(lengths, "n_tokens long, docs long")
    counts = write_table(counts.groupBy("n_tokens").agg(F.sum("docs").alias("docs")), "length_counts")
    counts = counts.withColumn("block", F.expr(f"n_tokens div {_BLOCK}"))
    tokens = F.col("docs") * F.col("n_tokens")

    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)  # a row per 4096 lengths
    blocks = counts.groupBy("block").agg(F.sum("docs").alias("d"), F.sum(tokens).alias("t"))
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("d").over(later), F.lit(0)).alias("docs_after"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("tokens_after"),
    )
    total = counts.agg(F.sum("docs").alias("all_docs"), F.sum(tokens).alias("all_tokens"))
    within = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    return (
        counts.join(blocks, "block")
        .join(F.broadcast(total))  # one row
        .withColumn("docs_at_least", F.col("docs_after") + F.sum("docs").over(within))
        .withColumn("tokens_at_least", F.col("tokens_after") + F.sum(tokens).over(within))
        .select(
            "n_tokens",
            "docs",
            "docs_at_least",
            "tokens_at_least",
            (F.col("all_tokens") - F.col("tokens_at_least") + F.col("n_tokens") * F.col("docs_at_least")).alias("truncated_tokens"),
            ((F.col("all_docs") - F.col("docs_at_least") + F.col("docs")) / F.col("all_docs")).alias("share_at_most"),
        )
    )


def totals_at_limits(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """For each context limit: documents longer than it, and the tokens left when documents are cut to it."""
    limit = F.explode(F.array(*(F.lit(int(x)) for x in limits))).alias("context_limit")
    cut = histogram.select("n_tokens", "docs", limit)
    return cut.groupBy("context_limit").agg(
        F.sum(F.when(F.col("n_tokens") > F.col("context_limit"), F.col("docs")).otherwise(0)).alias("docs_cut"),
        F.sum(F.col("docs") * F.least("n_tokens", "context_limit")).alias("tokens_left"),
    )


def length_quantiles(histogram: DataFrame, shares: Sequence[float]) -> DataFrame:
    """The smallest length that at least each share of the documents does not exceed."""
    share = F.explode(F.array(*(F.lit(float(x)) for x in shares))).alias("share")
    held = histogram.select("n_tokens", "share_at_most", share).where("share_at_most >= share")
    return held.groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))


def document_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length histogram of all documents."""
    return length_histogram(spark.read.parquet(f"{data_dir}/documents.parquet"))
