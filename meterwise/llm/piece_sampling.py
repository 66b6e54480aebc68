"""Sampled segmentations of texts into SentencePiece pieces, and lossless decoding.

All ways to cut a text into pieces form a lattice. Forward filtering sums the probability of all paths to each
position; backward sampling then draws one path from the end to the start. Draws depend on the seed, the row's key
and the place in the text alone, so a run can be repeated on any cluster. Pieces never reach over the start of a word,
so the lattice of a text is a chain of word lattices, and each distinct word is filtered once.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterwise.llm.words import free_name, mix

#: Extra spaces, a word with the space before it, or a single space or line end. Longer words come in several parts.
_LONGEST = 24
_WORDS = re.compile(rf" {{1,16}}(?= )| ?[^ \n]{{1,{_LONGEST - 1}}}|[ \n]")
#: Characters sampled together, and where a longer text may be cut.
_TOGETHER = 1 << 18
_CUT = re.compile(r"(?<=[^ ]) ")
#: Words remembered at once.
_CAPACITY = 150_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Ids from here on stand for characters that only bytes can write.
_RARE = 1 << 24


class PieceSampler:
    """Samples segmentations with the pieces of a model file.

    The model ranks its pieces; a piece of rank r has a probability in proportion to (r + 1) ** -alpha. Characters
    without a piece are written as bytes, and so is a literal U+2581, which in pieces stands for a space.
    """

    def __init__(self, path: str, alpha: float = 1.0):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        plain.sort(key=lambda i: (-model.get_score(i), i))
        self._pieces = {model.id_to_piece(i).replace("▁", " "): i for i in plain}
        self._tables = [self._table(n) for n in range(1, max(map(len, self._pieces)) + 1)]
        weights = np.arange(1, len(plain) + 1, dtype=float) ** -alpha
        self._chance = np.zeros(len(ids))
        self._chance[plain] = weights / weights.sum()
        self._rare_chance = float(self._chance[plain[-1]]) ** 2
        self._bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        values = [b""] * len(ids)
        for piece, i in self._pieces.items():
            values[i] = piece.encode()
        for b, i in enumerate(self._bytes):
            values[i] = bytes([b])
        self._data = np.frombuffer(b"".join(values), np.uint8)  # what pieces stand for, and where each begins
        self._starts = np.append(0, np.cumsum([len(v) for v in values]))
        self._forget()

    def _table(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the first ``length`` characters of pieces in ascending order, and the piece that each is, or -1."""
        heads = {p[:length]: -1 for p in self._pieces if len(p) >= length}
        heads |= {p: i for p, i in self._pieces.items() if len(p) == length}
        keys = np.zeros(len(heads), np.uint64)
        for k in range(length):
            keys = keys * _FACTOR + np.array([ord(p[k]) for p in heads], np.uint64)
        order = np.argsort(keys)
        return keys[order], np.array(list(heads.values()), np.int64)[order]

    def _forget(self) -> None:
        self._known: dict[str, int] = {}  # word to 32 * its first node + its length; node + k is the place after k characters
        self._firsts = np.zeros(0, np.int64)  # by node: its first edge; the others follow
        # by edge: cumulated probability among those of its node, length and piece
        self._shares, self._lengths, self._ids = np.zeros(0), np.zeros(0, np.int8), np.zeros(0, np.int32)

    def _learn(self, words: list[str]) -> None:
        """Forward filtering of new words, all at once."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        ends = np.cumsum(sizes)
        word = np.repeat(np.arange(len(words)), sizes)
        firsts = ends - sizes + np.arange(len(words))  # a word has one node more than characters
        self._known.update(zip(words, (32 * (self._firsts.size + firsts) + sizes).tolist(), strict=True))
        node = int(ends[-1]) + len(words)
        start, value = np.arange(codes.size), np.zeros(codes.size, np.uint64)
        found = []  # (node of the end, length, piece)
        for length, (keys, ids) in enumerate(self._tables, 1):
            inside = start + length <= ends[word[start]]
            start, value = start[inside], value[inside] * _FACTOR + codes[start[inside] + length - 1]
            near = np.minimum(np.searchsorted(keys, value), keys.size - 1)
            hit = keys[near] == value
            start, value, piece = start[hit], value[hit], ids[near[hit]]
            whole = piece >= 0
            at = start[whole] + word[start[whole]] + length
            found.append((at, np.full(at.size, length), piece[whole]))
        at, lengths, ids = (np.concatenate(x) for x in zip(*reversed(found), strict=True))
        bare = np.ones(node, bool)
        bare[at] = bare[firsts] = False
        bare = np.flatnonzero(bare)
        owner = np.searchsorted(firsts, bare, "right") - 1
        at = np.concatenate([at, bare])
        lengths = np.concatenate([lengths, np.ones(bare.size, np.int64)])
        ids = np.concatenate([ids, _RARE + codes[bare - owner - 1].astype(np.int64)])
        order = np.argsort(at, kind="stable")
        at, lengths, ids = at[order], lengths[order], ids[order]
        chance = np.where(ids < _RARE, self._chance[np.minimum(ids, self._chance.size - 1)], self._rare_chance)
        reached = np.zeros(node)
        reached[firsts] = 1.0
        place = np.arange(node) - np.repeat(firsts, sizes + 1)
        by_place = np.argsort(place[at], kind="stable")
        cuts = np.searchsorted(place[at][by_place], np.arange(1, _LONGEST + 2))
        weight = np.zeros(at.size)
        for a, b in zip(cuts, cuts[1:], strict=False):
            now = by_place[a:b]
            weight[now] = reached[at[now] - lengths[now]] * chance[now]
            np.add.at(reached, at[now], weight[now])
        # the edges of a node are next to each other, long pieces first; shares depend on the word alone
        starts = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        edges = np.diff(np.append(starts, at.size))
        share = weight / reached[at]
        for k in range(1, int(edges.max())):
            now = starts[edges > k] + k
            share[now] += share[now - 1]
        share[starts + edges - 1] = 1.0
        first = np.zeros(node, np.int64)
        first[at[starts]] = starts + self._shares.size
        self._firsts = np.concatenate([self._firsts, first])
        self._shares = np.concatenate([self._shares, share])
        self._lengths = np.concatenate([self._lengths, lengths.astype(np.int8)])
        self._ids = np.concatenate([self._ids, ids.astype(np.int32)])

    def sample(self, words: list[str], draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of all words in order, and where each word's pieces end. ``draws`` has a random integer per word."""
        new = [w for w in dict.fromkeys(words) if w not in self._known]
        if len(self._known) + len(new) > _CAPACITY and self._known:
            self._forget()
            new = list(dict.fromkeys(words))
        if new:
            self._learn(new)
        base, left = np.divmod(np.fromiter(map(self._known.__getitem__, words), np.int64, len(words)), 32)
        active, counts, steps = np.arange(len(words)), np.zeros(len(words), np.int64), []
        while active.size:
            edge = self._firsts[base[active] + left[active]]
            chance = (mix(draws[active] + left[active].astype(np.uint64)) >> np.uint64(12)) * 2.0**-52
            below = np.flatnonzero(self._shares[edge] <= chance)
            while below.size:
                edge[below] += 1
                below = below[self._shares[edge[below]] <= chance[below]]
            steps.append((active, self._ids[edge]))
            counts[active] += 1
            left[active] -= self._lengths[edge]
            active = active[left[active] > 0]
        ends = np.cumsum(counts)
        out = np.empty(int(ends[-1]) if ends.size else 0, np.int32)
        for k, (who, ids) in enumerate(steps):
            out[ends[who] - 1 - k] = ids
        return self._as_bytes(out, ends)

    def _as_bytes(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Write characters without a piece as the ids of their bytes."""
        rare = np.flatnonzero(ids >= _RARE)
        if not rare.size:
            return ids, ends
        kinds, which = np.unique(ids[rare], return_inverse=True)
        coded = [[self._bytes[b] for b in chr(k - _RARE).encode()] for k in kinds.tolist()]
        times = np.ones(ids.size, np.int64)
        times[rare] = np.array([len(c) for c in coded])[which]
        firsts = np.cumsum(times) - times
        out = np.repeat(ids, times)
        table = np.array([c + [0] * (4 - len(c)) for c in coded])
        for k in range(4):
            longer = times[rare] > k
            out[firsts[rare][longer] + k] = table[which[longer], k]
        return out, (firsts + times)[ends - 1]

    def decode(self, pieces: pa.ListArray) -> pa.StringArray:
        """The texts of segmentations, exactly as they were."""
        sizes = pa.compute.fill_null(pa.compute.list_value_length(pieces), 0).to_numpy(zero_copy_only=False)
        ids = pieces.flatten().to_numpy(zero_copy_only=False)
        ends = np.append(0, np.cumsum(sizes))
        starts, lengths = self._starts[ids], self._starts[ids + 1] - self._starts[ids]
        firsts = ends[:-1][sizes > 0]  # texts begin with a space of their own
        starts[firsts] += 1
        lengths[firsts] -= 1
        to = np.append(0, np.cumsum(lengths))
        text = np.empty(to[-1], np.uint8)
        for a in range(0, ids.size, _TOGETHER):
            b = min(a + _TOGETHER, ids.size)
            text[to[a] : to[b]] = self._data[np.repeat(starts[a:b] - to[a:b], lengths[a:b]) + np.arange(to[a], to[b])]
        out = pa.Array.from_buffers(pa.string(), len(pieces), [None, pa.py_buffer(to[ends].astype(np.int32)), pa.py_buffer(text)])
        out.validate(full=True)
        return pa.compute.if_else(pieces.is_null(), None, out) if pieces.null_count else out


@functools.lru_cache(2)
def piece_sampler(path: str, alpha: float) -> PieceSampler:
    """One sampler per worker process."""
    return PieceSampler(path, alpha)


def default_model() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _parts(texts: list[str | None]) -> Iterator[tuple[int, str]]:
    """Texts with their leading space, very long ones in parts that end before a word."""
    for i, text in enumerate(texts):
        text, at = f" {text}" if text else "", 0
        while at < len(text):
            cut = _CUT.search(text, at + _TOGETHER)
            to = cut.start() if cut else len(text)
            yield i, text[at:to]
            at = to


def _sample_rows(sampler: PieceSampler, keys: np.ndarray, texts: list[str | None]) -> pa.Array:
    """A list of piece ids for each text."""
    found: list[np.ndarray] = []
    sizes, done = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    words: list[str] = []
    held: list[tuple[int, int]] = []
    size = 0

    def flush() -> None:
        rows, counts = np.array(held).T
        owner = np.repeat(rows, counts)
        # a text in parts fills a round with each, so that no row occurs twice in one
        number = np.concatenate([done[r] + np.arange(n) for r, n in held])
        draws = mix(keys[owner] + number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        ids, ends = sampler.sample(words, draws)
        at = np.append(0, ends)[np.append(0, np.cumsum(counts))]
        np.add.at(sizes, rows, np.diff(at))
        np.add.at(done, rows, counts)
        found.append(ids)

    for row, part in _parts(texts):
        own = _WORDS.findall(part)
        words += own
        held.append((row, len(own)))
        size += len(part)
        if size >= _TOGETHER:
            flush()
            words, held, size = [], [], 0
    if held:
        flush()
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    values = np.concatenate(found) if found else np.zeros(0, np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.int32()))
    missing = np.array([t is None for t in texts], bool)
    return pa.compute.if_else(pa.array(missing), pa.scalar(None, lists.type), lists) if missing.any() else lists


def sample_pieces(docs: DataFrame, key: str = "doc_id", seed: int = 0, alpha: float = 1.0, model: str | None = None) -> DataFrame:
    """Add ``pieces``, a sampled segmentation of ``text``, to ``docs``, replacing a column of that name.

    The same seed, key and text give the same pieces. A larger alpha favours frequent pieces. Null text gives null,
    empty text no pieces; rows with a null key share one key.
    """
    model = model or default_model()
    kept = [f for f in docs.schema if f.name != "pieces"]
    schema = T.StructType([*kept, T.StructField("pieces", T.ArrayType(T.IntegerType()))])
    name = free_name(docs.columns, "_key")
    rows = docs.select(*(F.col(f"`{f.name}`") for f in kept), F.xxhash64(F.lit(seed), F.col(f"`{key}`")).alias(name))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = piece_sampler(model, alpha)
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                keys = batch[name].to_numpy().view(np.uint64)
                pieces = _sample_rows(sampler, keys, batch["text"].to_pylist())
                yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), pieces], schema.names)

    return rows.mapInArrow(sample, schema)


def decode_pieces(rows: DataFrame, model: str | None = None) -> DataFrame:
    """Add ``decoded``, the text that ``pieces`` stand for, replacing a column of that name."""
    model = model or default_model()
    kept = [f for f in rows.schema if f.name != "decoded"]
    schema = T.StructType([*kept, T.StructField("decoded", T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = piece_sampler(model, 1.0)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), sampler.decode(batch["pieces"])], schema.names)

    return rows.select(*(F.col(f"`{f.name}`") for f in kept)).mapInArrow(decode, schema)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sampled segmentation of every document, and whether decoding gives its text back."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    rows = decode_pieces(sample_pieces(docs))
    return rows.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", F.col("decoded").eqNullSafe(F.col("text")).alias("lossless"))
