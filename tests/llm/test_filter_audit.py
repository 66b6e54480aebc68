"""The filter audit against a plain walk through every order, on rows made up for these tests."""

from __future__ import annotations

import itertools
import re

import pytest

from meterwise.llm import filter_audit

LONG = " ".join(f"word{i}" for i in range(120))
ROWS = [
    (1, LONG, "en"),
    (2, LONG, "en"),
    (3, LONG, None),
    (3, LONG, None),
    (4, "short # text", "en"),
    (5, None, "en"),
    (6, "", "de"),
    (7, "SHORT TEXT", "de"),
    (8, LONG.upper() + " &", "de"),
    (9, "same " * 150, "en"),
    (10, "same " * 150, "en"),
    (None, LONG, "en"),
    (None, "Ünïcode\x0bwords\x85here", ""),
    (11, "a" * 300_000 + " b|", "fr"),
]
LABELS = [(1, 1, 0), (2, 1, 0), (2, 1, 0), (4, 0, 1), (7, 1, 1), (10, 1, None), (99, 1, 1), (None, 1, 1)]


def _failed(i, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in ROWS),
    }


def _plain():
    good, toxic = {i for i, q, _ in LABELS if q == 1}, {i for i, _, t in LABELS if t == 1}
    good, toxic = good - {None}, toxic - {None}
    docs = [(p or "", _failed(i, t), i in good, i in toxic) for i, t, p in ROWS]
    out = {}
    for part in {d[0] for d in docs}:
        total = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = [d for d in docs if d[0] == part]
            everything = left
            for step, f in enumerate(order, 1):
                gone = [d for d in left if d[1][f]]
                left = [d for d in left if not d[1][f]]
                total[f] += len(gone)
                late = sum(d[1][f] for d in everything) - len(gone)
                alone = sum(d[1][f] and sum(d[1].values()) == 1 for d in everything)
                out[part, "".join(order), step] = [len(left), len(gone), late, alone, sum(d[2] for d in gone), sum(d[3] for d in gone)]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(total[order[step - 1]])
    return out


@pytest.fixture(scope="module")
def tables(spark):
    docs = spark.createDataFrame([(*r, "x", 1) for r in ROWS], "doc_id long, text string, lang string, part string, mask int")
    return docs.repartition(4), spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")


def test_every_order_matches_a_plain_walk(tables):
    got = filter_audit.order_steps(filter_audit.failure_cells(*tables)).collect()
    found = {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley] for r in got}
    assert len(got) == len(found) == 4 * 600 and all(r["filter"] == r.filter_order[r.step - 1] for r in got)
    assert found == _plain()


def test_no_documents_give_no_rows(tables):
    docs, labels = tables
    assert filter_audit.order_steps(filter_audit.failure_cells(docs.where("false"), labels)).count() == 0
    assert filter_audit.failure_cells(docs, labels.where("false")).where("good + toxic > 0").count() == 0
