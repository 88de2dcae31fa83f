"""A binary store of token ids that opens single documents cheaply.

A store is a folder of shards that follow each other in ascending ``doc_id`` order.  Ids are
serialized as little-endian unsigned integers and each document is one Zstandard frame, compressed
with a dictionary that all shards share, because a short document alone gives a compressor nothing
to refer to.  A shard holds::

    magic "IDS1" | id width (1 byte) | SHA-256 of the dictionary (32 bytes) | frames |
    index: per document a doc_id (int64), a has-id flag (uint8), a frame end (uint64), a count (uint32) |
    number of documents (uint64) | offset of the index (uint64)

so a reader finds a document's frame in the index without touching the others.  The manifest, a
table that Spark commits, names the shards that count; files of lost or repeated tasks are not in it.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteledger.llm.encoding import tokenizer_json, word_encoder
from siteledger.llm.tables import written
from siteledger.session import scratch_path

MAGIC = b"IDS1"
HEAD = len(MAGIC) + 1 + 32
INDEX = np.dtype([("doc_id", "<i8"), ("has_id", "u1"), ("end", "<u8"), ("n", "<u4")])


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder on local, Hadoop or object storage."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", uri))


def train_dictionary(docs: DataFrame, spec: str, end_id: int, documents: int, size: int) -> bytes:
    """A shared dictionary from the serialized ids of ``documents`` documents, picked by a hash, of
    which the first 8,000 characters count.  The bound keeps training on the driver small; the
    dictionary affects file size only.  Too few rows to train on give an empty dictionary."""
    pick = F.xxhash64("doc_id", "text").alias("pick")
    # Only hashes are ordered, so that no texts but the picked ones reach the driver.
    last = docs.select(pick).orderBy("pick").limit(documents).agg(F.max("pick")).first()[0]
    picked = docs.where(pick <= F.lit(last)).select(F.substring("text", 1, 8000)).limit(documents)
    samples = word_encoder(spec, spaces=True).encode([r[0] for r in picked.collect()], end_id)
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _frames(spec: str, dictionary: bytes, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(spec, spaces=True)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        press = zstandard.ZstdCompressor(level=3, dict_data=shared)
        for batch in batches:
            ids = encoder.encode(batch["text"].to_pylist(), end_id)
            counts = pa.array([len(x) // encoder.dtype.itemsize for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], counts, pa.array(map(press.compress, ids), pa.binary())],
                ["doc_id", "n_tokens", "frame"],
            )

    return encode


def _write_shard(folder: str, width: int, dictionary_hash: bytes):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        name = f"{uuid.uuid4().hex}.ids"
        index, at, out = [], HEAD, None
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                out = system.open_output_stream(f"{path}/{name}")
                out.write(MAGIC + bytes([width]) + dictionary_hash)
            frames = batch["frame"].to_pylist()
            part = np.zeros(batch.num_rows, INDEX)
            part["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
            part["has_id"] = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
            part["end"] = at + np.cumsum([len(x) for x in frames])
            part["n"] = batch["n_tokens"].to_numpy()
            at = int(part["end"][-1])
            index.append(part)
            out.write(b"".join(frames))
        if out is not None:
            table = np.concatenate(index)
            out.write(table.tobytes() + np.array([len(table), at], "<u8").tobytes())
            out.close()
            row = {"shard": TaskContext.get().partitionId(), "file": name, "tokens": int(table["n"].sum())}
            yield pa.RecordBatch.from_pylist([row], pa.schema([("shard", pa.int64()), ("file", pa.string()), ("tokens", pa.int64())]))

    return write


def write_store(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0, dictionary_documents: int = 2000, dictionary_size: int = 64 << 10) -> tuple[DataFrame, bytes]:
    """Encodes every whole text (null: empty), appends ``end_id`` and writes the shards to
    ``folder``.  Returns the manifest (shard, file, tokens, start) and the dictionary.

    Rows without ``doc_id`` come first; rows that share one keep a fixed order among themselves.
    Columns besides ``doc_id`` and ``text`` are ignored.  An empty table gives an empty manifest.
    """
    docs = docs.select("doc_id", "text")
    spec = tokenizer_json(tokenizer)
    width = word_encoder(spec, spaces=True).dtype.itemsize
    dictionary = train_dictionary(docs, spec, end_id, dictionary_documents, dictionary_size)
    frames = docs.mapInArrow(_frames(spec, dictionary, end_id), "doc_id long, n_tokens long, frame binary")
    frames = written(frames.withColumn("row", F.monotonically_increasing_id()), "token-frames")
    system, path = open_folder(folder)
    system.create_dir(path)
    system, _ = open_folder(folder)
    with system.open_output_stream(f"{path}/dictionary.zstd") as f:
        f.write(dictionary)
    order = ["doc_id", "row"]
    shards = frames.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _write_shard(folder, width, hashlib.sha256(dictionary).digest()), "shard long, file string, tokens long"
    )
    before = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    return written(shards, "token-manifest").withColumn("start", before), dictionary


class Shard:
    """One opened shard; ``ids(i)`` reads the i-th document alone."""

    def __init__(self, folder: str, name: str, dictionary: bytes):
        system, path = open_folder(folder)
        self.file = system.open_input_file(f"{path}/{name}")
        head = self.file.read_at(HEAD, 0)
        if head[:4] != MAGIC or head[5:] != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{name} is no shard written with this dictionary")
        self.dtype = np.dtype(f"<u{head[4]}")
        size = self.file.size()
        count, at = np.frombuffer(self.file.read_at(16, size - 16), "<u8").tolist()
        self.index = np.frombuffer(self.file.read_at(count * INDEX.itemsize, at), INDEX)
        self.begin = np.concatenate([[HEAD], self.index["end"][:-1]]).astype(np.int64)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        self.unpress = zstandard.ZstdDecompressor(dict_data=shared)

    def ids(self, i: int) -> np.ndarray:
        begin = int(self.begin[i])
        return np.frombuffer(self.unpress.decompress(self.file.read_at(int(self.index["end"][i]) - begin, begin)), self.dtype)


def read_store(manifest: DataFrame, folder: str, dictionary: bytes) -> DataFrame:
    """Reads every document back from the shards: doc_id, start (ids of all documents before it),
    n_tokens, ids_crc32 (of the ids as little-endian unsigned 32-bit integers), shard and place."""
    schema = pa.schema([(c, pa.int64()) for c in ("doc_id", "start", "n_tokens", "ids_crc32", "shard", "place")])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            shard = Shard(folder, row["file"], dictionary)
            n = shard.index["n"].astype(np.int64)
            sums = [zlib.crc32(shard.ids(i).astype("<u4").tobytes()) for i in range(len(n))]
            columns = [
                pa.array(shard.index["doc_id"], mask=shard.index["has_id"] == 0),
                pa.array(row["start"] + np.cumsum(n) - n),
                pa.array(n),
                pa.array(sums, pa.int64()),
                pa.array(np.full(len(n), row["shard"])),
                pa.array(np.arange(len(n))),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    tasks = manifest.repartitionByRange(max(1, manifest.count()), "shard")
    return tasks.mapInArrow(documents, ", ".join(f"{c} long" for c in schema.names))


def token_store(docs: DataFrame, tokenizer: str, folder: str | None = None, end_id: int = 0) -> DataFrame:
    """Writes the store (by default in a new folder under the checkpoint folder) and returns what
    reading it back gives."""
    folder = folder or scratch_path(docs.sparkSession, "token-store")
    manifest, dictionary = write_store(docs, tokenizer, folder, end_id)
    return read_store(manifest, folder, dictionary)
