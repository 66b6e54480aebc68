"""Corpus operators against plain versions, on small rows made up for these tests."""

from __future__ import annotations

import collections
import itertools
import math
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterwise.llm import (
    bottom_k,
    decontamination,
    encoding,
    interpolated_lm,
    language_filters,
    length_histogram,
    line_dedup,
    ngram_join,
    piece_sampling,
    revisits,
    token_files,
)

NOTICE = "All rights reserved by the invented Example Press of Nowhere."
WORDS = [f"word{i}" for i in range(400)]
BASE = " ".join(WORDS[:100])
TEXTS = [
    (1, BASE),
    (2, BASE),
    (3, " ".join(WORDS[:98]) + " other end"),
    (4, " ".join(WORDS[100:200]).upper() + "\n" + NOTICE),
    (4, " ".join(WORDS[100:200]).upper() + "\n" + NOTICE),
    (5, None),
    (6, ""),
    (7, "  \n\t "),
    (8, "It's 2 o'clock — ́ café, CAFÉ İstanbul <|endoftext|> ▁ 漢字 𝄞\x0b##"),
    (9, "short text"),
    (10, "Short  TEXT"),
    (None, "a row without an id\n" + NOTICE),
    (None, None),
    (11, "x" * 200_000 + " " + "long words of a very long text " * 5_000),
    *((20 + i, f"page {i} tells its own tale\n  {NOTICE.upper()}\nbye") for i in range(5)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", 1.5, "x") for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, n_lines string").repartition(5)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_words_encode_as_whole_texts_do():
    path = encoding.default_tokenizer()
    whole, own = Tokenizer.from_file(path), encoding.WordEncoder(path)
    whole.encode_special_tokens = True
    for _, text in TEXTS:
        expected = whole.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), own.dtype).tolist() == expected
        assert own.count(text) == len(expected)


def test_token_files_hold_all_documents_in_order(spark, docs, nothing):
    files = token_files.write_token_files(docs, length=64, parts=3)
    found = sorted(token_files.read_documents(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((i for i, _ in TEXTS), key=lambda i: -1 if i is None else i)
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    one = files.orderBy("part").first()
    ids, mask = token_files.TokenFile(one.path).sequence(0)
    assert ids.size == 64 and mask[: min(64, one.n_tokens)].all()
    assert token_files.read_documents(token_files.write_token_files(nothing)).count() == 0


def test_length_histogram_answers_every_limit(docs, nothing):
    encoder = encoding.word_encoder(encoding.default_tokenizer())
    lengths = [encoder.count(t) for _, t in TEXTS]
    table = length_histogram.length_histogram(docs).cache()
    for r in table.collect():
        assert r.docs_at_least == sum(n >= r.n_tokens for n in lengths)
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in lengths)
    limits = length_histogram.totals_at_limits(table, [7, 500]).collect()
    assert {r.context_limit: r.tokens_left for r in limits} == {k: sum(min(n, k) for n in lengths) for k in (7, 500)}
    middle = length_histogram.length_quantiles(table, [0.5]).first().n_tokens
    assert middle == sorted(lengths)[math.ceil(len(lengths) / 2) - 1]
    assert length_histogram.length_histogram(nothing).count() == 0


def test_repeated_lines_stay_in_the_last_document(docs, nothing):
    got = line_dedup.drop_repeated_lines(docs)
    assert set(got.columns) == {*docs.columns, "n_dropped"}
    texts = collections.defaultdict(list)
    for r in got.collect():
        texts[r.doc_id].append((r.text, r.n_lines, r.n_dropped))
    assert texts[24] == [(f"page 4 tells its own tale\n  {NOTICE.upper()}\nbye", 3, 0)]
    assert texts[20] == [("page 0 tells its own tale\nbye", 3, 1)]
    assert texts[5] == [(None, 1, 0)] and len(texts[4]) == 2 and texts[4][0][2] == 1
    assert ("a row without an id", 2, 1) in texts[None]
    assert line_dedup.drop_repeated_lines(nothing).count() == 0


def test_similar_documents_share_a_component(docs, nothing):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similarity_components(docs).where("doc_id is not null").collect()}
    assert [got[i][1] for i in (1, 2, 3, 9, 10)] == [1, 1, 1, 9, 9]
    assert got[5] == (0, 5) and got[6] == (0, 6) and got[7] == (0, 7) and got[9] == (1, 9)
    kept = [r.doc_id for r in ngram_join.keep_one_per_component(docs).collect()]
    assert {1, 4, 9} <= set(kept) and not {2, 3, 10} & set(kept) and kept.count(4) == 1
    assert ngram_join.similarity_components(nothing).count() == 0


def test_texts_without_duplicates_stay_where_they_are(spark):
    text = "concat_ws(' ', transform(sequence(1, 20), i -> hash(if(id = 399, 0, id), i)))"
    table = spark.range(0, 400, 1, 4).selectExpr("id as doc_id", f"{text} as text")
    place = F.spark_partition_id().alias("place")
    before = {r.doc_id: r.place for r in table.select("doc_id", place).collect()}
    after = {r.doc_id: r.place for r in ngram_join.keep_one_per_component(table).select("doc_id", place).collect()}
    assert after == {k: v for k, v in before.items() if k != 399}


def test_links_match_all_pairs(monkeypatch):
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.choice(60, rng.integers(1, 40)).astype(np.uint64)) for _ in range(150)]
    forest, expected = ngram_join._Forest(150), ngram_join._Forest(150)
    for i, j in ngram_join.similar_links(sets, 50):
        forest.join(i, j)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            both = np.intersect1d(a, b).size
            if 100 * both >= 50 * (a.size + b.size - both):
                expected.join(i, j)
    assert [forest.find(i) for i in range(150)] == [expected.find(i) for i in range(150)]


def test_large_buckets_link_all_sets_despite_repeated_rows():
    names = ["shingle", "node", "size", "need"]
    nodes = np.repeat(np.arange(60), 1000)  # each set comes from a thousand tasks
    table = pa.table([np.full(nodes.size, 5), nodes, np.full(nodes.size, 90), np.full(nodes.size, 2)], names)
    pieces = ngram_join._sorted_groups(table.to_batches(10_000), names, ngram_join._SMALL)
    links = [r for p in pieces for found in ngram_join._bucket_pairs(p, 80) for r in found.to_pylist()]
    assert {(r["a"], r["b"]) for r in links if r["need"] == 0} == {(0, i) for i in range(1, 60)}


def test_frequent_shingles_show_in_a_full_sketch():
    counts = np.random.default_rng(8).poisson(400, 100_000)
    counts[:100] += 100
    slots = ngram_join.crowded(counts)
    assert slots[:100].all() and slots.mean() < 0.35


def test_large_clusters_are_parted_without_losing_links(spark):
    # made-up texts: all share 40 words, and each is there with one word changed
    texts = [[f"t{i}w{k}" for k in range(60)] + [f"notice{k}" for k in range(40)] for i in range(60)]
    texts += [[*t[:30], "changed", *t[31:]] for t in texts]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    sets = [r for batch in table.toArrow().to_batches() for r in ngram_join._shingle_sets(batch, 5)]
    names = [ngram_join.set_hash(s) for s in sets]
    nodes = spark.createDataFrame([(n, s.size) for n, s in zip(names, sets, strict=True)], "node long, n_shingles long")
    for large in (50, 1 << 21):
        found = dict(ngram_join.candidate_clusters(table, nodes, 5, 80, large).select("node", "cluster").collect())
        assert all(found[names[i]] == found[names[i + 60]] for i in range(60))
    assert {r.component_id for r in ngram_join.similarity_components(table).collect()} == set(range(60))


def test_prefixes_share_what_they_promise():
    rng = np.random.default_rng(6)
    levels = rng.choice([0, 0, 0, 3, 9], ngram_join._SLOTS).astype(np.uint8)
    for _ in range(200):
        a = np.unique(rng.integers(0, 2**63, 150).astype(np.uint64))
        b = np.unique(np.concatenate([a[rng.random(a.size) > 0.08], rng.integers(0, 2**63, 8).astype(np.uint64)]))
        both = np.intersect1d(a, b).size
        if 100 * both >= 80 * (a.size + b.size - both):
            (x, m), (y, n) = ngram_join.prefix(a, levels, 80), ngram_join.prefix(b, levels, 80)
            assert np.intersect1d(x, y).size >= min(m, n)


def test_benchmark_passages_are_found_despite_replaced_words(spark, docs, nothing):
    item = [f"item{i}" for i in range(30)]
    changed = [w if i % 9 != 4 else "new" for i, w in enumerate(item)]
    rows = [(100, " ".join(WORDS[:50] + changed + WORDS[50:90])), (101, " ".join(item).upper()), (102, " ".join(item[:6] + WORDS[:60])), (103, None)]
    corpus = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short"), (4, " ".join(WORDS[300:309])), (None, BASE)], "item_id long, text string")
    found = decontamination.find_benchmark_passages(corpus, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(100, 1), (101, 1)]
    assert decontamination.drop_contaminated(corpus, items).count() == corpus.count() - 2
    assert decontamination.drop_contaminated(corpus, items.where("false")).count() == corpus.count()
    assert decontamination.find_benchmark_passages(nothing, items).count() == 0


def test_benchmark_passages_are_found_wherever_words_were_replaced(spark):
    rows, items = [], []
    for size, replaced in ((8, 1), (10, 2), (14, 2), (15, 3), (17, 5)):
        item = [f"item{size}-{i}" for i in range(size)]
        items.append((size, " ".join(item)))
        for places in itertools.combinations(range(size), replaced):
            rows.append((len(rows), " ".join(["before", *("new" if i in places else w for i, w in enumerate(item)), "after"]), size, size - replaced))
    docs = spark.createDataFrame(rows, "doc_id long, text string, size long, same long")
    found = decontamination.find_benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.same_words) for r in found.collect()} == {(i, size, same) for i, _, size, same in rows}


def test_every_passage_that_counts_has_a_seed():
    masks = [(len(m), int(m, 2)) for m in decontamination.MASKS]
    # the most equal words in a row of words that no mask fits into, by which of its last nine are equal
    most = {0: 0}
    for size in range(1, 36):
        longer = collections.defaultdict(int)
        for (last, equal), new in itertools.product(most.items(), (0, 1)):
            row = 2 * last + new
            if not any(row & mask == mask for span, mask in masks if span <= size):
                longer[row % 512] = max(longer[row % 512], equal + new)
        most = longer
        if size >= 8:
            assert max(most.values()) < (-(-8 * size // 10) if size < 15 else max(12, -(-7 * size // 10)))


def test_scores_follow_the_counts(spark, docs, nothing):
    rows = docs.select("doc_id", "text", (F.col("doc_id") == 3).alias("held_out"))
    got = interpolated_lm.score_documents(rows).collect()
    training = collections.Counter(w for i, t in TEXTS if i != 3 for w in [*_words(t), None])
    total, distinct = sum(training.values()), len(training)
    third = next(r for r in got if r.doc_id == 3)
    tokens = [*_words(TEXTS[2][1]), None]
    assert (third.held_out, third.n_tokens, third.train_tokens) == (True, len(tokens), total) and len(got) == len(TEXTS)
    assert third.base_score == pytest.approx(sum(math.log10((training[w] + 1) / (total + distinct + 1)) for w in tokens))
    assert third.base_score < third.score < 0
    assert interpolated_lm.score_documents(nothing.select("doc_id", "text", F.lit(False).alias("held_out"))).count() == 0


def test_counts_of_very_common_words_stay_exact():
    key, count = np.array([7], np.uint64).tobytes(), np.array([3_000_000_000], np.uint32).tobytes()
    rows = [{"group": g, "block": b, "role": interpolated_lm.FIT, "keys": key, "counts": count} for g in (0, 1) for b in (1, 2)]
    found = [a for g in (0, 1) for a in interpolated_lm._total((pa.scalar(g),), [pa.RecordBatch.from_pylist(rows[2 * g : 2 * g + 2])])]
    own = pa.Table.from_batches(found).filter(pa.compute.field("block") == 1)
    assert [x.tolist() for x in interpolated_lm._gather(own, "total")] == [[6_000_000_000]] * 2


def test_mixture_weights_favour_the_better_estimate():
    weights = interpolated_lm.learn_weights(np.array([3, 3]), np.array([[1.0, 0.1, 50.0], [1.0, 0.1, 20.0]]), np.array([5.0, 5.0]))
    assert weights[3].argmax() == 2 and weights.sum(axis=1) == pytest.approx(1)


def test_probabilities_of_all_words_sum_to_one():
    counts = np.array([5, 3, 2, 0])  # three known words and one that stands for all others
    weights = interpolated_lm.learn_weights(np.array([3]), np.array([[1.0, 0.1, 50.0]]), np.array([5.0]))
    for before, following in ((0, np.zeros(4)), (5, np.array([1, 4, 0, 0]))):
        p = interpolated_lm.estimates(counts, np.full(4, before), following, 10, 3)
        own = weights[interpolated_lm.bucket(np.full(4, before))].T
        assert (own * p).sum() == pytest.approx(1)


def test_languages_of_held_out_documents(spark, medium_dir, docs):
    table = spark.read.parquet(f"{medium_dir}/documents.parquet")
    filters = language_filters.fit_language_filters(table.where("doc_id % 2 = 0"))
    found = language_filters.predict_language(table.where("doc_id % 2 = 1"), filters)
    assert found.where("lang_pred = lang").count() >= 0.98 * found.count()
    odd = {r.doc_id: (r.lang_pred, r.score) for r in language_filters.predict_language(docs, filters).collect()}
    assert odd[5] == odd[6] == odd[7] == ("und", 0.0) and odd[11][0] != "und"
    for unlabelled in (table.where("false"), table.limit(3).withColumn("text", F.lit(""))):
        nothing_learned = language_filters.fit_language_filters(unlabelled)
        assert language_filters.predict_language(docs, nothing_learned).where("lang_pred = 'und' and score = 0").count() == docs.count()


def test_every_labelled_language_is_learned(spark):
    # made-up texts: many in one language, many copies of one, and a single one in another language
    common = [(f"the house of number {i} stands by the road", "en") for i in range(3000)]
    rare = [("žluťoučký kůň úpěl ďábelské ódy", "cs"), ("", "xx"), ("a", "xx")]
    rows = spark.createDataFrame(common + [("one text copied again and again", "en")] * 3000 + rare, "text string, lang string")
    filters = language_filters.fit_language_filters(rows, max_docs=50)
    assert filters.languages == ["cs", "en"] and filters.languages[filters.usual] == "en"
    assert filters.predict("příliš žluťoučký kůň")[0] == "cs" and filters.predict("a house by the road")[0] == "en"


def test_any_number_of_languages_is_learned(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    texts = {f"{a}{b}": f"{a}{b}{a}{a}{b}{b} {b}{a}{b}{a}{a}" for a, b in itertools.islice(itertools.combinations(letters, 2), 130)}  # made up
    filters = language_filters.fit_language_filters(spark.createDataFrame([(t, k) for k, t in texts.items()], "text string, lang string"))
    assert [filters.predict(t)[0] for t in texts.values()] == list(texts)


def test_memory_of_counting_ngrams_is_bounded():
    rng = np.random.default_rng(3)
    texts = [rng.integers(97, 123, 1 << 14, np.uint8).tobytes().decode() for _ in range(1 << 10)]
    batch = pa.RecordBatch.from_pydict({"text": texts, "lang": ["en"] * len(texts)})
    tracemalloc.start()
    try:
        total = sum(pa.compute.sum(found["n"]).as_py() for found in language_filters.gram_counts(iter([batch])))
        assert tracemalloc.get_traced_memory()[1] < 250e6
    finally:
        tracemalloc.stop()
    assert total == sum(g.size for t in texts for g in language_filters._grams(t))


def test_sampled_pieces_decode_to_the_text(docs, nothing):
    first = piece_sampling.decode_pieces(piece_sampling.sample_pieces(docs, seed=1)).collect()
    assert all(r.decoded == r.text for r in first)
    again = piece_sampling.sample_pieces(docs.repartition(2), seed=1).collect()
    assert sorted(str(r.pieces) for r in again) == sorted(str(r.pieces) for r in first)
    other = piece_sampling.sample_pieces(docs, seed=2).collect()
    assert sorted(str(r.pieces) for r in other) != sorted(str(r.pieces) for r in first)
    assert piece_sampling.sample_pieces(nothing).count() == 0


def test_decoding_takes_nulls_slices_and_empty_texts():
    sampler = piece_sampling.piece_sampler(piece_sampling.default_model(), 1.0)
    texts = ["skipped", None, "", " ", "two  words\n", "é\u2581\U0001f600", None, "x" * 100]
    pieces = piece_sampling._sample_rows(sampler, np.arange(len(texts), dtype=np.uint64), texts)
    assert sampler.decode(pieces).to_pylist() == texts
    assert sampler.decode(pieces[1:]).to_pylist() == texts[1:]
    assert sampler.decode(pieces[:0]).to_pylist() == []


def test_pieces_are_drawn_by_their_probability():
    sampler = piece_sampling.PieceSampler(piece_sampling.default_model())

    def cuts(text):
        if not text:
            yield ()
        for k in range(1, len(text) + 1):
            if (piece := sampler._pieces.get(text[:k])) is not None:
                yield from ((piece, *rest) for rest in cuts(text[k:]))

    chance = {c: math.prod(sampler._chance[i] for i in c) for c in cuts(" then")}
    n = 40_000
    ids, ends = sampler.sample([" then"] * n, np.random.default_rng(3).integers(0, 2**63, n).astype(np.uint64))
    drawn = collections.Counter(tuple(x.tolist()) for x in np.split(ids, ends[:-1]))
    for cut, p in chance.items():
        assert drawn[cut] / n == pytest.approx(p / sum(chance.values()), abs=0.01)


def test_fingerprints_estimate_and_merge(spark):
    a, b = " ".join(WORDS[:300]), " ".join(WORDS[:200] + WORDS[300:])
    rows = spark.createDataFrame([(a, b, None, "")], "a string, b string, c string, d string")
    ka, kb, kc, kd = (bottom_k.bottom_k(F.col(c)) for c in "abcd")
    joined = bottom_k.bottom_k(F.lit(" ".join(WORDS[:250])))
    tail = bottom_k.bottom_k(F.lit(" ".join(WORDS[246:300])))
    got = rows.select(
        bottom_k.resemblance(ka, kb).alias("near"),
        bottom_k.containment(ka, kb).alias("inside"),
        bottom_k.distinct_shingles(ka).alias("size"),
        (bottom_k.merge(joined, tail) == ka).alias("merges"),
        (F.size(kc) + F.size(kd)).alias("empty"),
        bottom_k.resemblance(kc, kd).alias("both_empty"),
    ).first()
    assert got.near == pytest.approx(196 / 396, abs=0.15) and got.inside == pytest.approx(196 / 296, abs=0.2)
    assert got["size"] == pytest.approx(296, rel=0.3) and got.merges and got.empty == 0 and got.both_empty == 1


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [
        (1, "http://www.Example.org/a/?utm_source=x#top", 1, "response", 200, {"ETag": '"1"', "Server": "s", "Date": "d1"}, "first"),
        (2, "https://example.org/a", 2, "revisit", 304, {"etag": 'W/"1"', "date": "d2", "Server": "other"}, None),
        (3, "https://example.org/a", 3, "response", 503, {}, "error"),
        (4, "https://example.org/a", 4, "revisit", 304, {"ETag": '"2"'}, None),
        (5, "https://example.org/b", 4, "revisit", 304, {}, None),
        (6, None, 4, "revisit", 304, None, None),
        (2, "https://example.org/a", 2, "revisit", 304, {"etag": 'W/"1"', "date": "d2", "Server": "other"}, None),
        (None, "https://example.org/a", 2, "revisit", 304, {}, None),
    ]
    schema = "record_id long, url string, day int, kind string, status int, headers map<string,string>, body string"
    for repeated in (rows[1], rows[6]):
        repeated[5].update({"Vary": "accept", "vary": "cookie"})
    records = spark.createDataFrame(rows, schema).withColumn("captured_at", F.expr("timestamp_seconds(1704067200 + day * 86400)"))
    got = {r.record_id: r for r in revisits.resolve_revisits(records).collect()}
    assert {k: (r.outcome, r.source_id, r.body) for k, r in got.items()} == {
        2: ("resolved", 1, "first"),
        4: ("changed", 1, None),
        5: ("no response", None, None),
        6: ("no response", None, None),
    }
    assert got[2].headers == {"etag": 'W/"1"', "date": "d2", "server": "s", "vary": "accept, cookie"}
    assert revisits.resolve_revisits(records.where("false")).count() == 0


def test_pipeline_stages_keep_the_columns(spark, small_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, small_dir)
        assert after.columns == docs.columns
        assert 0 < after.count() <= docs.count()
        docs = after


def test_pipeline_stages_take_any_columns(spark, docs, small_dir):
    import corpus_pipeline

    names = ["_doc", "_drops", "_key", "_found", "_row", "_kept", "_lang", "_score", "_lines", "_dropped", "n_dropped", "lang_pred"]
    wide = docs.withColumns({c: F.lit("own") for c in names})
    for _, stage in corpus_pipeline.STAGES:
        for rows in (wide, wide.where("false"), wide.withColumn("text", F.lit(None).cast("string"))):
            after = stage(spark, rows, small_dir)
            assert after.columns[: len(rows.columns)] == rows.columns
            assert after.where(" or ".join(f"{c} <> 'own'" for c in names)).count() == 0
