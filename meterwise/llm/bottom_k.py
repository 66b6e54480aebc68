"""Bottom-k fingerprints of documents, built with Spark's own functions alone.

A fingerprint holds the k smallest hashes of a text's distinct word shingles. Fingerprints of parts merge into that
of the whole, and two of them estimate resemblance, containment and the number of distinct shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashes kept per text.
K = 128


def bottom_k(text: Column, width: int = 5, k: int = K) -> Column:
    """The k smallest distinct 64-bit hashes of all runs of ``width`` words, ascending.

    Words are parted by ASCII white space and compared in lower case. A text with fewer words is one run; a null text and
    one without words give an empty array.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashed = F.transform(words, lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        runs = F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(h) - width + 1, F.lit(1))),
            lambda i: F.xxhash64(*(F.get(h, i + (j - 1)) for j in range(width))),
        )
        return F.when(F.size(h) > 0, F.slice(F.array_sort(F.array_distinct(runs)), 1, k)).otherwise(F.array().cast("array<bigint>"))

    # a one-element transform names the word hashes, so that they are computed once
    return F.get(F.transform(F.array(hashed), shingles), F.lit(0))


def merge(a: Column, b: Column, k: int = K) -> Column:
    """Fingerprint of two texts' shingles together."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, k)


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below k."""
    share = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated Jaccard similarity of the shingle sets, 0 to 1; 1 for two empty ones."""
    both = merge(a, b, k)
    shared = F.size(F.array_intersect(F.array_intersect(a, b), both))
    return F.when(F.size(both) > 0, shared / F.size(both)).otherwise(F.lit(1.0))


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of a's shingles that b has too, 0 to 1; 1 where a is empty."""
    shared = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) > 0, F.least(F.lit(1.0), shared / distinct_shingles(a, k))).otherwise(F.lit(1.0))


def as_text(a: Column) -> Column:
    """The fingerprint in hexadecimal, 16 digits a hash."""
    return F.array_join(F.transform(a, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def fingerprint_documents(docs: DataFrame, text: str = "text", into: str = "sketch", k: int = K) -> DataFrame:
    """Add the fingerprint of one text column to ``docs``, replacing a column of that name."""
    return docs.withColumn(into, bottom_k(F.col(f"`{text}`"), k=k))
