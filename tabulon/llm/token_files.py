"""Binary files of token ids with Elias-Fano coded document boundaries.

A file holds one or more shards. A shard is a header of six little-endian 64-bit integers (mark,
shard bytes, bytes per id, documents without an id, smallest document id, number of ids), the
document ids above the smallest and the documents' end positions, both Elias-Fano coded, then the
ids of all documents one after another. A line feed follows each shard: Spark's own text writer
stores the shards, so files appear only when their task has committed, on any storage that Spark
can write. Files in the order of their names hold the documents by ascending id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stage
from .elias_fano import EliasFano
from .tokens import binary, encoder, share_definition

MARK = 0x3153444B4F54
HEADER = 48
SHARD_IDS = 1 << 23


def pack_shard(doc_ids: list[int | None], ids: list[np.ndarray]) -> bytes:
    """One shard. ``doc_ids`` ascend, missing ones first."""
    missing = sum(d is None for d in doc_ids)
    known = np.array(doc_ids[missing:], np.int64)
    smallest = int(known[0]) if len(known) else 0
    joined = np.concatenate(ids)
    body = (EliasFano.encode((known - smallest).view(np.uint64))
            + EliasFano.encode(np.cumsum([len(x) for x in ids])) + joined.tobytes())
    return np.array([MARK, HEADER + len(body), joined.itemsize, missing, smallest, len(joined)], "<i8").tobytes() + body


class Shard:
    """A shard at ``at`` in a file's bytes: ``doc_ids``, and ``ids(i)`` of the i-th document."""

    def __init__(self, data: bytes, at: int = 0):
        mark, self.size, width, missing, smallest, count = (int(x) for x in np.frombuffer(data, "<i8", 6, at))
        if mark != MARK:
            raise ValueError(f"no shard of token ids at byte {at}")
        view = memoryview(data)[at + HEADER:at + self.size]
        known = EliasFano(view)
        self.ends = EliasFano(view[known.size:])
        self.doc_ids = [None] * missing + (known.all().view(np.int64) + smallest).tolist()
        self.tokens = np.frombuffer(view, f"<u{width}", count, known.size + self.ends.size)

    def ids(self, i: int) -> np.ndarray:
        return self.tokens[self.ends.select(i - 1) if i else 0:self.ends.select(i)]


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1,
                      doc_id: str = "doc_id", text: str = "text", shard_ids: int = SHARD_IDS) -> None:
    """Encode every text, append ``end_id`` to each and write the files to the new folder ``path``.

    A null text counts as empty. Rows without an id come first; rows with the same id follow
    each other in the order of their texts.
    """
    definition = share_definition(docs, tokenizer_path)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, names, held, size = encoder(definition.value), [], [], 0
        end = np.array([end_id], words.dtype)
        for batch in batches:
            for name, ids in zip(batch["doc_id"].to_pylist(), words.encode(batch["text"].to_pylist()), strict=True):
                names.append(name)
                held.append(np.append(ids, end))
                size += len(held[-1])
                if size >= shard_ids:
                    yield pa.record_batch([binary([pack_shard(names, held)])], names=["shard"])
                    names, held, size = [], [], 0
        if names:
            yield pa.record_batch([binary([pack_shard(names, held)])], names=["shard"])

    (docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(shards, "shard binary").select(F.col("shard").cast("string")).write.text(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``: a row per document, in the files' order of ids.

    ``start`` counts the ids of all documents before it, over all files. The checksum is that of
    the ids as little-endian unsigned 32-bit integers.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
                data, at, shift = content.as_buffer().to_pybytes(), 0, 0
                while at < len(data):
                    shard = Shard(data, at)
                    ends = shard.ends.all().astype(np.int64)
                    starts = np.concatenate([[0], ends[:-1]])
                    wide = shard.tokens.astype("<u4")
                    sums = [zlib.crc32(wide[a:b]) for a, b in zip(starts, ends, strict=True)]
                    yield pa.record_batch([
                        pa.array([name] * len(ends)), pa.array(shard.doc_ids, pa.int64()), pa.array(starts + shift),
                        pa.array(ends - starts), pa.array(sums, pa.int64())],
                        names=["path", "doc_id", "start", "n_tokens", "ids_crc32"])
                    at, shift = at + shard.size + 1, shift + len(wide)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    found = stage(files.mapInArrow(
        documents, "path string, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"), "token-documents")
    # One row per file: the ids in all files before it.
    before = F.sum("ids").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    files = (found.groupBy(F.col("path").alias("file")).agg(F.sum("n_tokens").alias("ids"))
             .select("file", F.coalesce(before, F.lit(0)).alias("before")))
    return found.join(files, F.col("path") == F.col("file")).select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
