"""Vector codes against plain Lloyd rounds over all vectors at once, on rows made up for these tests."""

from __future__ import annotations

import collections
import hashlib
import math

import numpy as np
import pytest

from meterwise.llm import vector_codes


def _plain(rows, entries=16, rounds=6):
    kept = [(i, lab, [math.floor(4096 * float(np.float32(x))) for x in v]) for i, v, lab in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[2]))
    width = len(kept[0][2]) // 8
    parts = [[v[p * width : (p + 1) * width] for _, _, v in kept] for p in range(8)]
    books = [own[:entries] for own in parts]

    def near(x, book):
        return min(range(len(book)), key=lambda k: (sum((a - b) ** 2 for a, b in zip(x, book[k], strict=True)), k))

    for _ in range(rounds):
        for own, book in zip(parts, books, strict=True):
            members = collections.defaultdict(list)
            for x in own:
                members[near(x, book)].append(x)
            for k, xs in members.items():
                book[k] = [sum(c) // len(xs) for c in zip(*xs, strict=True)]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    out, labels = [], collections.Counter()
    for n, (i, lab, _) in enumerate(kept):
        codes = [near(own[n], book) for own, book in zip(parts, books, strict=True)]
        error = sum((a - b) ** 2 for own, book, k in zip(parts, books, codes, strict=True) for a, b in zip(own[n], book[k], strict=True))
        labels[lab] += error
        out.append((i, "".join(f"{k:02x}" for k in codes), error, lab))
    return sorted(((i, code, error, labels[lab], digest) for i, code, error, lab in out), key=str)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(8)
    out = [(i, rng.normal(size=16).round(3).tolist(), int(i % 3)) for i in range(300)]
    out += [(i, [0.5] * 16, None) for i in range(300, 420)]  # one vector many times over
    out += [(5, [0.1] * 16, 1), (7, out[7][1], 1), (None, [-0.25] * 16, None)]
    return out + [(500, None, 1), (501, [float("nan")] * 16, 1), (502, [None] + [1.0] * 15, 1), (503, [float("inf")] * 16, 1), (504, [], 2)]


def _table(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<float>, label int, code string, n int").repartition(5)


@pytest.mark.parametrize("members", [500_000, 40])
def test_codes_match_plain_rounds(spark, rows, monkeypatch, members):
    monkeypatch.setattr(vector_codes, "_MEMBERS", members)
    got = vector_codes.encode_vectors(_table(spark, rows))
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted((tuple(r) for r in got.collect()), key=str) == _plain(rows)


def test_few_or_no_vectors(spark, rows):
    few = [*rows[:5], (600, [1.0] * 8, 1)]
    assert sorted((tuple(r) for r in vector_codes.encode_vectors(_table(spark, few)).collect()), key=str) == _plain(few[:5])
    assert vector_codes.encode_vectors(_table(spark, rows[-5:])).count() == 0


def test_only_parts_that_change_their_entry_move(spark, rows):
    vectors = vector_codes.integer_vectors(_table(spark, rows).select("vec_id", "embedding"), "embedding", 4096, 8)
    books = np.array([r.embedding for r in vectors.orderBy("vec_id").limit(16).collect()]).reshape(16, 8, 2).transpose(1, 0, 2)
    members = vectors.select("embedding").mapInArrow(vector_codes._place(books, 1), vector_codes._MEMBER)
    other = books[:, ::-1].copy()
    moved = members.mapInArrow(vector_codes._leavers([books, other], 1), vector_codes._MEMBER).collect()
    assert moved and all(r.origin != r.entry and r.placed == 1 for r in moved)
    assert members.mapInArrow(vector_codes._leavers([books, books], 1), vector_codes._MEMBER).count() == 0
    # nothing moves again from where it has left before
    assert members.mapInArrow(vector_codes._leavers([books, other, other], 1), vector_codes._MEMBER).count() == 0
