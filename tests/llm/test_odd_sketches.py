"""Near duplicates against a comparison of all pairs, on rows made up for these tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from meterwise.llm import odd_sketches, words


def _texts():
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(900)]
    texts = [(None, "lonely words without an id here"), (None, None), (900, None), (901, ""), (902, " \n\t"), (903, "One two"), (904, "one  TWO"), (905, "one two three")]
    texts += [(906, "very long text " * 60_000), (907, "very long text " * 60_000 + "!"), (1, "a"), (1, "a"), (None, "a")]
    for group in range(12):
        base = rng.choices(vocabulary, k=rng.choice([6, 20, 80, 300]))
        for copy in range(rng.choice([2, 5, 25])):
            own = [w if rng.random() > rng.choice([0, 0.01, 0.03]) else "new" for w in base]
            texts.append((group * 40 + copy + 10, " ".join(own)))
    return texts


def _plain(rows):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    out = []
    for (i, _), s, g in zip(rows, sets, group, strict=True):
        ids = [r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None]
        out.append((i, len(s), min(ids, default=None), i == min(ids, default=None)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    return _texts()


@pytest.mark.parametrize("block", [1 << 21, 300])
def test_groups_match_a_comparison_of_all_pairs(spark, rows, monkeypatch, block):
    monkeypatch.setattr(odd_sketches, "_BLOCK", block)
    monkeypatch.setattr(odd_sketches, "_PIVOTS", 2)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, node int, part string").repartition(5)
    got = odd_sketches.near_duplicates(docs)
    assert sorted((tuple(r) for r in got.collect()), key=str) == _plain(rows)


def test_no_documents(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert odd_sketches.near_duplicates(docs.where("false")).count() == 0


def test_large_buckets_are_one_cluster(monkeypatch):
    monkeypatch.setattr(odd_sketches, "_BUCKET", 20)
    rng = np.random.default_rng(2)
    buckets = np.repeat([1, 2, 3], [2, 90, 5])
    nodes = np.concatenate([np.arange(2), np.repeat(np.arange(30), 3), np.arange(5)])
    sketches = [rng.bytes(64) for _ in nodes]  # no two alike
    table = pa.table({"bucket": buckets, "node": nodes, "size": np.full(nodes.size, 9), "sketch": sketches})
    links = [tuple(r.values()) for b in odd_sketches._bucket_links(iter(table.to_batches(11)), 80) for r in b.to_pylist()]
    assert set(links) == {(0, i) for i in range(1, 30)}


def test_sketches_tell_high_similarities_apart():
    rng = np.random.default_rng(1)

    def different(similarity):
        n = 400
        both = round(2 * n * similarity / (1 + similarity))
        a, b, shared = (rng.integers(0, 2**63, k).astype(np.uint64) for k in (n - both, n - both, both))
        x, y = (odd_sketches.odd_sketch(odd_sketches.minhashes(np.concatenate([own, shared]))) for own in (a, b))
        return int(np.bitwise_count(x ^ y).sum())

    near, far = [different(0.8) for _ in range(300)], [different(0.5) for _ in range(300)]
    assert max(near) <= odd_sketches._DIFFERENT and np.mean(near) == pytest.approx(84, abs=3)
    assert np.mean(np.array(far) > odd_sketches._DIFFERENT) > 0.95
    assert different(1.0) == 0


def test_small_batches_keep_all_rows():
    batch = pa.RecordBatch.from_pydict({"text": ["abc", None, "", "x" * 50, "de", "f"], "n": range(6)})
    pieces = list(words.small_batches(iter([batch, batch.slice(0, 0)]), most=5))
    assert pa.Table.from_batches(pieces).to_pylist() == batch.to_pylist() and [p.num_rows for p in pieces] == [3, 1, 2]
