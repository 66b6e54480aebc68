"""Text corpus pipeline: from raw documents to sampled token pieces.

Each stage is a function of (spark, docs, data_dir) and returns a DataFrame; ``run`` writes the result of each as
Parquet and gives it to the next. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm import decontamination, language_filters, line_dedup, ngram_join, piece_sampling
from meterwise.llm.words import free_name
from meterwise.sources.sinks import write_table

#: Texts with a smaller share of known n-grams are in no language that the documents are labelled with.
MIN_LANGUAGE_SCORE = 0.1


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those in none of the labelled languages.

    Texts of fewer than 20 characters have too few n-grams for a score and only need a letter, and so do all texts
    where no document is labelled.
    """
    filters = language_filters.fit_language_filters(docs)
    if not filters.languages:
        return docs.where("text rlike '\\\\p{L}'")
    lang, score = names = [free_name(docs.columns, c) for c in ("_lang", "_score")]
    known = (F.col(lang) != "und") & ((F.col(score) >= MIN_LANGUAGE_SCORE) | (F.length("text") < 20))
    return language_filters.predict_language(docs, filters, names).where(known).drop(*names)


def dedupe_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that many documents repeat, and the documents of which nothing is left."""
    names = [free_name(docs.columns, c) for c in ("_lines", "_dropped")]
    return line_dedup.drop_repeated_lines(docs, names=names).where(f"{names[1]} = 0 or text rlike '\\\\S'").drop(*names)


def dedupe_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.keep_one_per_component(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add a sampled segmentation of each text."""
    return piece_sampling.sample_pieces(docs)


STAGES = [
    ("language ID", identify_language),
    ("line dedup", dedupe_lines),
    ("n-gram Jaccard join", dedupe_documents),
    ("benchmark decontamination", decontaminate),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
