"""A word bigram model smoothed by deleted interpolation, scored on all texts.

The probability of a word mixes three estimates: its share of all words plus one, its share of all words, and its share
of the words after the one before. The mixture weights depend on how often that word before was seen, and are learned
by expectation-maximisation on training documents that are left out of the counts.

Texts are packed into blocks of whole documents. Each block sends its distinct words and bigrams once to the tasks
that count them and gets the totals back, so common words cost a row per block and no count table is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.words import mix, small_batches, text_buffer, word_hashes
from meterwise.sources.sinks import write_table

#: Words in a block, unless one document has more.
_BLOCK = 1 << 20
#: Words counted in one group, about.
_GROUP = 1 << 20
#: Words whose probabilities are worked out together.
_SLICE = 1 << 16
#: Stands for the end of a text, which also is what comes before its first word.
_END = np.uint64(0x5E0D0F7E87)
#: Weights are learned for contexts seen 0, 1, 2-3, 4-7, ... times.
_BUCKETS = 24
#: Steps in which ratios of probabilities are kept while learning, per power of two, and their largest power.
_STEPS, _TOP = 8, 40
FIT, TUNE, REST = 0, 1, 2


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents with one role, each text followed by the end mark."""
    held: dict[int, list] = {FIT: [], TUNE: [], REST: []}
    sizes = dict.fromkeys(held, 0)
    number = TaskContext.get().partitionId() << 32

    def block(role: int) -> pa.RecordBatch:
        nonlocal number
        number += 1
        ids, texts = zip(*held[role], strict=True)
        vocabulary, words = np.unique(np.concatenate(texts), return_inverse=True)
        held[role], sizes[role] = [], 0
        return pa.RecordBatch.from_pydict(
            {
                "block": [number],
                "role": [role],
                "docs": pa.array([ids], pa.list_(pa.int64())),
                "sizes": pa.array([[t.size for t in texts]], pa.list_(pa.int64())),
                "n": [words.size],
                "vocabulary": [vocabulary.tobytes()],
                "words": [words.astype(np.uint32).tobytes()],
            }
        )

    for batch in small_batches(batches):
        words, starts = word_hashes(batch["text"])
        for i, (doc, role) in enumerate(zip(batch["doc_id"].to_pylist(), batch["role"].to_pylist(), strict=True)):
            text = np.append(words[starts[i] : starts[i + 1]], _END)
            held[role].append((doc, text))
            sizes[role] += text.size
            if sizes[role] >= _BLOCK:
                yield block(role)
    for role, docs in held.items():
        if docs:
            yield block(role)


def _events(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words and bigrams of a block, and for each place the number of its word, the one before, its bigram."""
    vocabulary = np.frombuffer(row["vocabulary"], np.uint64)
    words = np.frombuffer(row["words"], np.uint32)
    end = np.searchsorted(vocabulary, _END).astype(np.uint32)
    before = np.append(end, words[:-1])  # blocks hold whole texts, so each starts after an end mark
    bigrams, which = np.unique(mix(vocabulary[before] * np.uint64(0x9E3779B97F4A7C15) + vocabulary[words]), return_inverse=True)
    return vocabulary, bigrams, words, before, which


def _flat(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in all rows of a binary column, one after another, and how many each row has."""
    data, starts = text_buffer(column.combine_chunks())
    return data[starts[0] : starts[-1]].view(kind), np.diff(starts) // np.dtype(kind).itemsize


def _rows(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A binary column whose rows hold the next ``sizes`` numbers each."""
    ends = np.append(0, np.cumsum(sizes)) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _total(group: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block, the totals of its words or bigrams in one group of hashes, over all blocks."""
    rows = pa.Table.from_batches(batches)
    keys, sizes = _flat(rows["keys"], np.uint64)
    counts, _ = _flat(rows["counts"], np.uint32)
    distinct, which = np.unique(keys, return_inverse=True)
    roles = rows["role"].to_numpy()
    role = np.repeat(roles, sizes)
    # sums of 64-bit floats are exact up to 2 ** 53
    fit, tune = (np.bincount(which[role == r], counts[role == r], distinct.size).astype(np.int64) for r in (FIT, TUNE))
    number = group[0].as_py()
    answers = {
        "block": rows["block"].combine_chunks(),
        "role": rows["role"].combine_chunks(),
        "group": np.full(len(roles), number),
        "fit": _rows(fit[which[role == TUNE]], np.where(roles == TUNE, sizes, 0)),  # only the tuning texts need it
        "total": _rows((fit + tune)[which], sizes),
        "distinct": np.zeros(len(roles), np.int64),
    }
    yield pa.RecordBatch.from_pydict(answers)
    if number % 2 == 0:
        known = int(np.count_nonzero(fit + tune))
        yield pa.RecordBatch.from_pydict({"block": [-1], "role": [-1], "group": [number], "fit": [b""], "total": [b""], "distinct": [known]})


def _count(blocks: DataFrame, groups: int) -> DataFrame:
    """For each block and group of hashes: how often its words and bigrams occur in the fitting texts and in all training texts.

    Rows of block -1 hold the number of distinct training words of a group instead.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                vocabulary, bigrams, words, _, which = _events(row)
                for kind, keys, places in ((0, vocabulary, words), (1, bigrams, which)):
                    counts = np.bincount(places, minlength=keys.size) * (row["role"] != REST)
                    sizes = np.diff(np.append(np.searchsorted(keys, _bounds(groups)), keys.size))
                    filled = np.flatnonzero(sizes)
                    columns = {
                        "group": 2 * filled + kind,
                        "block": np.full(filled.size, row["block"]),
                        "role": np.full(filled.size, row["role"]),
                        "keys": _rows(keys, sizes[filled]),
                        "counts": _rows(counts.astype(np.uint32), sizes[filled]),
                    }
                    yield pa.RecordBatch.from_pydict(columns)

    sent = blocks.mapInArrow(send, "group long, block long, role long, keys binary, counts binary")
    return sent.groupBy("group").applyInArrow(_total, "block long, role long, group long, fit binary, total binary, distinct long")


def _bounds(groups: int) -> np.ndarray:
    return (np.arange(groups, dtype=np.float64) * (2.0**64 / groups)).astype(np.uint64)


def _gather(answers: pa.Table, column: str) -> Iterator[np.ndarray]:
    """Counts of a block's words, then of its bigrams, in the order of their hashes."""
    answers = answers.select(["group", column]).sort_by("group")
    kinds = answers["group"].to_numpy() % 2
    for kind in (0, 1):
        yield _flat(answers.filter(pa.array(kinds == kind))[column], np.int64)[0]


def estimates(word: np.ndarray, before: np.ndarray, bigram: np.ndarray, total: int, distinct: int) -> np.ndarray:
    """The three estimates of each word's probability, from its count, that of the word before and of both together."""
    return np.stack([(word + 1) / (total + distinct + 1), word / max(total, 1), bigram / np.maximum(before, 1)])


def bucket(before: np.ndarray) -> np.ndarray:
    """The class of contexts that were seen so often."""
    return np.minimum(np.frexp(before.astype(float))[1], _BUCKETS - 1)


def learn_weights(seen: np.ndarray, ratios: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Mixture weights per bucket by expectation-maximisation.

    ``ratios`` has the estimates of each kind of event in proportion to the first, ``counts`` how often it occurred.
    Buckets without events take the weights of all events together.
    """
    weights = np.full((_BUCKETS, 3), 1 / 3)
    everything = np.zeros(seen.size, int)
    for own in (everything, seen):
        mixed = np.repeat(weights[:1], _BUCKETS, axis=0) if own is seen else weights
        for _ in range(rounds if seen.size else 0):
            share = mixed[own] * ratios
            share *= (counts / share.sum(axis=1))[:, None]
            sums = np.stack([np.bincount(own, share[:, k], _BUCKETS) for k in range(3)], axis=1)
            full = sums.sum(axis=1, keepdims=True)
            mixed = np.where(full > 0, sums / np.maximum(full, 1e-300), mixed)
        weights = mixed
    weights = np.maximum(weights, 1e-9)
    weights[0, 2] = 0  # nothing is known to follow a word never seen, so its probability goes to the others
    return weights / weights.sum(axis=1, keepdims=True)


def score_documents(docs: DataFrame) -> DataFrame:
    """Log-probabilities of all texts under a model learned from those with ``held_out`` false.

    Takes doc_id, text and held_out (null: false). Returns doc_id, held_out, n_tokens, n_known (tokens seen in
    training), train_tokens, base_score (add-one unigrams) and score, in powers of ten. Words are parted by ASCII white
    space, with A-Z as a-z; every text ends with one more token, so a null or empty one has one token. Every row counts.
    """
    tune = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(8)) == 0, F.lit(False))
    role = F.when(F.coalesce("held_out", F.lit(False)), REST).when(tune, TUNE).otherwise(FIT).cast("long").alias("role")
    schema = "block long, role long, docs array<long>, sizes array<long>, n long, vocabulary binary, words binary"
    blocks = write_table(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), role).mapInArrow(_pack, schema), "text_blocks")
    sums = {r.role: r.n for r in blocks.groupBy("role").agg(F.sum("n").alias("n")).collect()}
    fit_tokens, train_tokens = sums.get(FIT, 0), sums.get(FIT, 0) + sums.get(TUNE, 0)
    groups = 1 + sum(sums.values()) // _GROUP
    answers = write_table(_count(blocks, groups), "word_counts")
    distinct = answers.where("block = -1").agg(F.sum("distinct")).first()[0] or 0

    def tally(_: tuple, block: pa.Table, found: pa.Table) -> pa.Table:
        _, _, words, before, which = _events(block.to_pylist()[0])
        word, bigram = _gather(found, "fit")
        p = estimates(word[words], word[before], bigram[which], fit_tokens, distinct)
        with np.errstate(divide="ignore"):
            steps = np.where(p[1:] > 0, np.clip(np.round(_STEPS * np.log2(p[1:] / p[0])), -_TOP * _STEPS + 1, _TOP * _STEPS), -_TOP * _STEPS)
        code = (bucket(word[before]) * 1000 + steps[0].astype(np.int64) + 400) * 1000 + steps[1].astype(np.int64) + 400
        kinds, counts = np.unique(code, return_counts=True)
        return pa.table({"code": kinds, "n": counts})

    def by_block(where: str, column: str) -> object:
        found = answers.where("block != -1").where(where).select("block", "group", column)
        return blocks.where(where).groupBy("block").cogroup(found.groupBy("block"))

    # ratios are kept in steps, so the number of kinds is bounded whatever the number of words
    kinds = by_block(f"role = {TUNE}", "fit").applyInArrow(tally, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    code = kinds["code"].to_numpy(np.int64)
    steps = np.stack([code // 1000 % 1000, code % 1000], axis=1) - 400
    ratios = np.where(steps > -_TOP * _STEPS, 2.0 ** (steps / _STEPS), 0)
    weights = learn_weights(code // 1_000_000, np.column_stack([np.ones(code.size), ratios]), kinds["n"].to_numpy(float))

    def score(_: tuple, block: pa.Table, found: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        _, _, words, before, which = _events(row)
        word, bigram = _gather(found, "total")
        base, mixed = np.empty(words.size), np.empty(words.size)
        for at in range(0, words.size, _SLICE):
            part = slice(at, at + _SLICE)
            context = word[before[part]]
            p = estimates(word[words[part]], context, bigram[which[part]], train_tokens, distinct)
            base[part] = np.log10(p[0])
            mixed[part] = np.log10((weights[bucket(context)].T * p).sum(axis=0))
        starts = np.cumsum([0, *row["sizes"][:-1]])
        return pa.table(
            {
                "doc_id": pa.array(row["docs"], pa.int64()),
                "held_out": [row["role"] == REST] * starts.size,
                "n_tokens": pa.array(row["sizes"], pa.int64()),
                "n_known": np.add.reduceat((word[words] > 0).astype(np.int64), starts),
                "train_tokens": np.full(starts.size, train_tokens),
                "base_score": np.add.reduceat(base, starts),
                "score": np.add.reduceat(mixed, starts),
            }
        )

    result = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return by_block("true", "total").applyInArrow(score, result)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents, learned from six sevenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_documents(docs.select("doc_id", "text", (F.crc32(F.col("doc_id").cast("string")) % 7 == 2).alias("held_out")))
