"""Token-id files for training: equal-length sequences and masks that a trainer can map into memory.

Documents are encoded in ascending id order and their ids, each document closed by an end id, run on without
gaps through sequences of fixed length. Every part is one Arrow file of record batches with the columns ``ids``
and ``mask`` (fixed-size lists; the mask is false on the padding that fills a part's last sequence), so sequence
``i`` lies at a known place and is read without copying. A second Arrow file beside it says where each document starts.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.encoding import default_tokenizer, word_encoder
from meterwise.session import new_table_path

#: Sequences in a record batch. All batches of a file but the last have this many.
BATCH_SEQUENCES = 128
_DOCS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def _open_fs(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


class _Output:
    """An Arrow file that appears under its name only once it is complete, so a retried task does no harm."""

    def __init__(self, path: str, schema: pa.Schema):
        self._fs, self._path = _open_fs(path)
        self._draft = f"{self._path}.{uuid.uuid4().hex}"
        self._stream = self._fs.open_output_stream(self._draft)
        self._writer = ipc.new_file(self._stream, schema)
        self.write = self._writer.write_batch

    def close(self) -> None:
        self._writer.close()
        self._stream.close()
        self._fs.move(self._draft, self._path)


class TokenFile:
    """Random access to one part: ``sequence(i)`` and ``tokens(start, stop)`` return views of the file's buffers."""

    def __init__(self, path: str):
        store, name = _open_fs(path)
        source = pa.memory_map(name) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(name)
        self._reader = ipc.open_file(source)
        self.length = self._reader.schema.field("ids").type.list_size
        self._at, self._batch = -1, None

    def _get(self, i: int) -> pa.RecordBatch:
        if i != self._at:
            self._at, self._batch = i, self._reader.get_batch(i)
        return self._batch

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of sequence ``i``."""
        batch, row = self._get(i // BATCH_SEQUENCES), i % BATCH_SEQUENCES
        return (
            batch["ids"][row].values.to_numpy(),
            batch["mask"][row].values.to_numpy(zero_copy_only=False),
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Ids from ``start`` to before ``stop``, counted from the start of the file."""
        size = BATCH_SEQUENCES * self.length
        parts = [
            self._get(i)["ids"].values.to_numpy()[max(0, start - i * size) : stop - i * size]
            for i in range(start // size, -(-stop // size))
        ]
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.zeros(0, np.uint16)])


def write_token_files(
    docs: DataFrame,
    tokenizer: str | None = None,
    root: str | None = None,
    length: int = 2048,
    end_id: int = 2,
    parts: int | None = None,
) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into files under ``root`` and list them: part, path, n_docs, n_tokens, start.

    ``start`` is the number of ids in all earlier parts. Null text is empty and gives the end id alone; rows with
    equal ids all count, in the order of a hash of their text, and null ids come first. No rows give no files. Without ``root`` a new
    folder under the session's shared one is used; it must be storage that pyarrow can open from every executor.
    """
    spark = docs.sparkSession
    tokenizer = tokenizer or default_tokenizer()
    root = (root or new_table_path(spark, "token_files")).rstrip("/")
    store, folder = _open_fs(root)
    store.create_dir(folder, recursive=True)
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        kind = pa.from_numpy_dtype(encoder.dtype)
        schema = pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        part = TaskContext.get().partitionId()
        path = f"{root}/part-{part:05d}.arrow"
        end = np.array([end_id], encoder.dtype).tobytes()
        size = BATCH_SEQUENCES * length * encoder.dtype.itemsize
        held = bytearray()
        n_docs = n_tokens = 0
        out = index = None

        def put(data: bytes) -> None:
            ids = np.frombuffer(data, encoder.dtype)
            room = -(-ids.size // length) * length
            filled, mask = np.zeros(room, encoder.dtype), np.zeros(room, bool)
            filled[: ids.size], mask[: ids.size] = ids, True
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), length) for x in (filled, mask)]
            out.write(pa.record_batch(lists, schema=schema))

        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                out, index = _Output(path, schema), _Output(f"{path}.docs", _DOCS)
            sizes = []
            for text in batch["text"]:
                ids = encoder.encode(text.as_py()) + end
                sizes.append(len(ids) // encoder.dtype.itemsize)
                held += ids
                while len(held) >= size:
                    put(bytes(held[:size]))
                    del held[:size]
            starts = n_tokens + np.cumsum([0, *sizes])
            index.write(pa.record_batch([batch["doc_id"], pa.array(starts[:-1]), pa.array(sizes)], schema=_DOCS))
            n_docs, n_tokens = n_docs + batch.num_rows, int(starts[-1])
        if out is not None:
            if held:
                put(bytes(held))
            out.close()
            index.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_docs": [n_docs], "n_tokens": [n_tokens]})

    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .withColumn("tie", F.xxhash64("text"))  # a small key: Spark samples the keys to set the ranges
        .repartitionByRange(parts, "doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie", "text")
    )
    written = ordered.mapInArrow(write, "part long, path string, n_docs long, n_tokens long").collect()  # a row a part
    rows, start = [], 0
    for part, path, n_docs, n_tokens in sorted(written):
        rows.append((part, path, n_docs, n_tokens, start))
        start += n_tokens
    return spark.createDataFrame(rows, "part long, path string, n_docs long, n_tokens long, start long")


def read_documents(files: DataFrame) -> DataFrame:
    """Every document of the listed files: doc_id, start (over all files), n_tokens and ids_crc32.

    The checksum is that of the ids as little-endian unsigned 32-bit integers, end id included.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                tokens = TokenFile(path)
                store, name = _open_fs(f"{path}.docs")
                with store.open_input_file(name) as source:
                    index = ipc.open_file(source)
                    for i in range(index.num_record_batches):
                        docs = index.get_batch(i)
                        starts, sizes = docs["start"].to_numpy(), docs["n_tokens"].to_numpy()
                        sums = [
                            zlib.crc32(tokens.tokens(a, a + n).astype("<u4").tobytes())
                            for a, n in zip(starts.tolist(), sizes.tolist(), strict=True)
                        ]
                        yield pa.RecordBatch.from_arrays(
                            [docs["doc_id"], pa.array(starts + base), docs["n_tokens"], pa.array(sums, pa.int64())],
                            ["doc_id", "start", "n_tokens", "ids_crc32"],
                        )

    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(parts, "part").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token files of all documents and return what they hold per document."""
    return read_documents(write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet")))
