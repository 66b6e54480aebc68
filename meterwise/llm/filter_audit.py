"""How text filters interact: what each removes, in every order in which they can be applied.

Which filters a document fails does not depend on their order. So documents are counted once by part, by the set of
filters that they fail (a bit mask) and by label; all orders are worked out from these few cells. A Gray code visits
every subset of filters by switching one filter at a time. Each cell keeps the number of active filters that it fails,
so a switch only touches the cells that this filter fails. A step of any order is the difference of two subsets.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: The filters by letter; a document fails one when the condition holds.
FILTERS = {
    "A": "fewer than 100 words",
    "B": "fewer than 80 distinct words in 100",
    "C": "more than 10 capital letters A-Z in 100 characters",
    "D": "a character of #$%&*|",
    "E": "the same text as a document with a smaller id",
}
_CAPITALS, _SIGNS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
_COPY = 1 << list(FILTERS).index("E")
#: What is counted of each cell: all documents, good ones and toxic ones.
_COUNTS = ("docs", "good", "toxic")
_STEPS = "part string, filter_order string, step int, filter string, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


def failed_by_text(text: str) -> int:
    """Mask of the filters A to D that a text fails; words are parted by ASCII white space."""
    data = text.encode()
    words = data.split()
    capitals = len(data) - len(data.translate(None, _CAPITALS))
    return (
        (len(words) < 100)
        | (100 * len(set(words)) < 80 * len(words)) << 1
        | (100 * capitals > 10 * len(text)) << 2
        | (len(data.translate(None, _SIGNS)) < len(data)) << 3
    )


def _failures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        masks, keys = [], []
        for value in batch["text"]:
            text = value.as_py() or ""
            masks.append(failed_by_text(text))
            keys.append(xxhash.xxh3_128_digest(text.encode()))
        columns = [batch["doc_id"], batch["part"], pa.array(keys, pa.binary()), pa.array(masks, pa.int32())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "key", "mask"])


def failure_cells(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Documents counted by part and failed filters: columns part, mask, docs, good, toxic.

    ``docs`` has doc_id and text, ``labels`` doc_id, quality and toxic; a document without labels is neither good nor
    toxic, and one with several rows of labels is what any of them says. A null text counts as empty, a null part as
    an empty string. Rows without an id fail filter E never, nor do they make others fail it; rows that repeat an id
    count each. Copies are compared by a 128-bit hash.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"))
    rows = rows.mapInArrow(_failures, "doc_id long, part string, key binary, mask int")
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.expr("int(quality = 1)")).alias("good"), F.max(F.expr("int(toxic = 1)")).alias("toxic"))
    marked = rows.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    # copies share their text and so their mask: a text has one row for each part and label, however often it occurs
    kinds = ["key", "part", "mask", "good", "toxic"]
    ids = marked.groupBy("doc_id", *kinds).agg(F.count("*").alias("n"))
    known = F.col("doc_id").isNotNull()
    texts = ids.groupBy(*kinds).agg(
        F.sum("n").alias("n"), F.sum(F.when(known, F.col("n"))).alias("known"), F.min(F.when(known, F.struct("doc_id", "n"))).alias("first")
    )
    least = F.min("first.doc_id").over(Window.partitionBy("key"))
    originals = F.when(F.col("first.doc_id") == least, F.col("first.n")).otherwise(0)
    texts = texts.withColumn("copies", F.coalesce(F.col("known") - originals, F.lit(0)))
    split = F.array(
        F.struct(F.col("mask").bitwiseOR(F.lit(_COPY)).alias("mask"), F.col("copies").alias("docs")),
        F.struct("mask", (F.col("n") - F.col("copies")).alias("docs")),
    )
    cells = texts.select("part", "good", "toxic", F.inline(split)).where("docs > 0")
    return cells.groupBy("part", "mask").agg(F.sum("docs").alias("docs"), *(F.sum(F.col("docs") * F.col(c)).alias(c) for c in _COUNTS[1:]))


def surviving(masks: np.ndarray, counts: np.ndarray, n_filters: int) -> np.ndarray:
    """What is left of ``counts`` (cells by measure) under every subset of filters, indexed by the subset's mask."""
    states = np.zeros((1 << n_filters, counts.shape[1]), np.int64)
    failed = np.zeros(masks.size, np.int64)  # active filters that each cell fails
    active, alive = 0, counts.sum(axis=0)
    states[0] = alive
    for turn in range(1, 1 << n_filters):
        switched = turn & -turn  # the lowest set bit: successive Gray codes differ in it
        fails = (masks & switched) > 0
        active ^= switched
        if active & switched:
            alive = alive - counts[fails & (failed == 0)].sum(axis=0)
            failed[fails] += 1
        else:
            failed[fails] -= 1
            alive = alive + counts[fails & (failed == 0)].sum(axis=0)
        states[active] = alive
    return states


def order_steps(cells: DataFrame, filters: str = "".join(FILTERS)) -> DataFrame:
    """Each step of every order of the filters in every part, from the cells of :func:`failure_cells`.

    ``removed`` documents fail the step's filter and passed all before it; ``redundant`` ones were removed earlier.
    ``unique_fails`` fail this filter alone. ``shapley`` is what the filter removes, summed over all orders.
    """
    n = len(filters)

    def steps(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))  # at most a row for each subset of filters
        masks = table["mask"].to_numpy()
        counts = np.stack([table[c].to_numpy() for c in _COUNTS], axis=1)
        states = surviving(masks, counts, n)
        failing = [int(counts[(masks >> f & 1) > 0, 0].sum()) for f in range(n)]
        alone = [int(counts[masks == 1 << f, 0].sum()) for f in range(n)]
        rows, shapley = [], [0] * n
        for order in itertools.permutations(range(n)):
            before = 0
            for step, f in enumerate(order, 1):
                after = before | 1 << f
                removed, good, toxic = (states[before] - states[after]).tolist()
                shapley[f] += removed
                rows.append((f, "".join(filters[i] for i in order), step, int(states[after, 0]), removed, failing[f] - removed, good, toxic))
                before = after
        part = key[0].as_py()
        names = [x.split()[0] for x in _STEPS.split(", ")]
        found = [(part, order, step, filters[f], kept, out, late, alone[f], good, toxic, shapley[f]) for f, order, step, kept, out, late, good, toxic in rows]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(names, r, strict=True)) for r in found],
            pa.schema([(c, pa.string() if c in ("part", "filter_order", "filter") else pa.int32() if c == "step" else pa.int64()) for c in names]),
        )

    return cells.groupBy("part").applyInArrow(steps, _STEPS)


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order of the five filters over all documents, by language."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    return order_steps(failure_cells(docs, labels))
