"""Web archives: writing pages as WARC records and reading records back from split files.

A reader that starts in the middle of a file can't trust the mark that begins a record, because a
payload may hold the same bytes. So every mark is only a candidate. Tasks cut the files at the
marks and work out, from each candidate's header, where its successor would begin. Starting from
the first record of each file, pointer jumping then finds the candidates that the chain of record
lengths really reaches: each round doubles the length of the jumps. The other candidates are bytes
of the payload around them and are put back there.

Spark's text source does the cutting (with the mark as its line separator) and the writing (with
the end of a record as its line separator). So files are split between tasks, payloads may hold
any bytes, and both work on every storage that Spark reaches.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stage

MARK, END = "WARC/1.0\r\n", "\r\n\r\n"
LENGTH = re.compile(rb"^content-length:[ \t]*([0-9]+)[ \t]*\r?$", re.I | re.M)


def write_warc(pages: DataFrame, path: str, record_id: str = "page_id", url: str = "url",
               payload: str = "html") -> None:
    """Write a response record per row to the new folder ``path``.

    A null payload is written as an empty one; a null id or address leaves its header out.
    """
    body = F.coalesce(F.col(payload).cast("string"), F.lit(""))

    def header(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "))

    head = F.concat_ws(
        "\r\n", F.lit("WARC-Type: response"),
        header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col(record_id).cast("string"), F.lit(">"))),
        header("WARC-Target-URI", F.col(url)),
        header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.lit("Content-Type: text/html;charset=utf-8"), header("Content-Length", F.octet_length(body)))
    (pages.select(F.concat(F.lit(MARK), head, F.lit(END), body).alias("record"))
     .write.option("lineSep", END).text(path))


def _head(content: bytes) -> tuple[int, int] | None:
    """Where the payload starts and how long it is, if this looks like a header."""
    end = content.find(b"\r\n\r\n")
    found = LENGTH.search(content, 0, end) if end >= 0 else None
    return (end + 4, int(found[1])) if found else None


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each piece's place in its split, its size and where its successor would begin."""
    split, at = None, 0
    for batch in batches:
        places, sizes, nexts = [], [], []
        for key, content in zip(zip(batch["path"].to_pylist(), batch["block"].to_pylist()), batch["content"].to_pylist(), strict=True):
            if key != split:
                split, at = key, 0
            head = _head(content)
            places.append(at)
            sizes.append(len(content) + len(MARK))
            nexts.append(at + sum(head) + len(END) + len(MARK) if head else None)
            at += sizes[-1]
        yield pa.record_batch([batch["path"], batch["block"], pa.array(places, pa.int64()), pa.array(sizes, pa.int64()),
                               pa.array(nexts, pa.int64())], names=["path", "block", "place", "size", "next"])


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces themselves with their place in the split."""
    split, at = None, 0
    for batch in batches:
        places = []
        for key, size in zip(zip(batch["path"].to_pylist(), batch["block"].to_pylist()),
                             pc.binary_length(batch["content"]).to_pylist(), strict=True):
            if key != split:
                split, at = key, 0
            places.append(at)
            at += size + len(MARK)
        yield pa.record_batch([batch["path"], batch["block"], pa.array(places, pa.int64()), batch["content"]],
                              names=["path", "block", "place", "content"])


def reachable(candidates: DataFrame, starts: DataFrame) -> DataFrame:
    """``path, at`` of the candidates (``path, at, next``) that lie on the chain from ``starts``."""
    jumps, found = candidates.where("next IS NOT NULL"), stage(starts, "warc-records")
    count = found.count()
    while True:
        further = (found.join(jumps, ["path", "at"]).select("path", F.col("next").alias("at"))
                   .join(candidates.select("path", "at"), ["path", "at"], "left_semi"))
        found = stage(found.union(further).distinct(), "warc-records")
        last, count = count, found.count()
        if count == last:
            return found
        beyond = jumps.select("path", F.col("at").alias("next"), F.col("next").alias("beyond"))
        jumps = stage(jumps.join(beyond, ["path", "next"]).select("path", "at", F.col("beyond").alias("next")), "warc-jumps")


def _parse(batches: Iterator[pa.RecordBatch], keep_payload: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, urls, sizes, digests, payloads = [], [], [], [], []
        for content in batch["content"].to_pylist():
            start, size = _head(content)
            fields = dict(line.partition(": ")[::2] for line in content[:start].decode("utf-8", "replace").split("\r\n"))
            payload = content[start:start + size]
            ids.append(fields.get("WARC-Record-ID"))
            urls.append(fields.get("WARC-Target-URI"))
            sizes.append(len(payload))
            digests.append(base64.b32encode(hashlib.sha1(payload).digest()).decode())
            payloads.append(payload)
        yield pa.record_batch(
            [batch["path"], batch["at"], pa.array(ids, pa.string()), pa.array(urls, pa.string()), pa.array(sizes, pa.int64()),
             pa.array(digests, pa.string())] + [pa.array(payloads, pa.binary())] * keep_payload,
            names=["path", "at", "record_id", "url", "payload_bytes", "payload_digest"] + ["payload"] * keep_payload)


def read_warc(spark: SparkSession, path: str, keep_payload: bool = True) -> DataFrame:
    """``path, at, record_id, url, payload_bytes, payload_digest, payload``: a row per record.

    The digest is the payload's SHA-1 in base 32. Where a record's length leads to no further
    record, the file's chain ends, and nothing behind that point is returned.
    """
    pieces = spark.read.option("lineSep", MARK).text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("content"))
    kinds = "path string, block bigint, place bigint"
    found = stage(pieces.mapInArrow(_candidates, f"{kinds}, size bigint, next bigint"), "warc-candidates")
    # Where each split's first piece begins in its file. One row per split.
    until = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = stage(found.groupBy("path", "block").agg(F.sum("size").alias("size")).select(
        "path", "block", F.coalesce(F.sum("size").over(until), F.lit(0)).alias("base")), "warc-splits")
    # The first piece of a file is what stands before its first mark: nothing, in a sound file.
    candidates = stage(found.join(splits, ["path", "block"]).select(
        "path", (F.col("base") + F.col("place")).alias("at"), (F.col("base") + F.col("next")).alias("next")
    ).where("at > 0"), "warc-candidates")
    records = reachable(candidates, candidates.where(F.col("at") == len(MARK)).select("path", "at"))
    parse = lambda df: df.select("path", "at", "content").mapInArrow(
        lambda batches: _parse(batches, keep_payload),
        "path string, at bigint, record_id string, url string, payload_bytes bigint, payload_digest string"
        + ", payload binary" * keep_payload)
    placed = (pieces.mapInArrow(_placed, f"{kinds}, content binary").join(splits, ["path", "block"])
              .select("path", (F.col("base") + F.col("place")).alias("at"), "content").where("at > 0"))
    inner = stage(candidates.join(records, ["path", "at"], "left_anti").select("path", "at"), "warc-inner-marks")
    if inner.isEmpty():
        return parse(placed)
    # Only files with a mark inside a payload: which record each of their pieces belongs to.
    marks = (records.withColumn("record", F.col("at")).join(inner.select("path").distinct(), "path", "left_semi")
             .unionByName(inner.withColumn("record", F.lit(None).cast("bigint"))))
    owner = F.last("record", ignorenulls=True).over(Window.partitionBy("path").orderBy("at"))
    owned = marks.select("path", "at", owner.alias("record"))
    split = stage(owned.join(owned.where("at != record").select("path", "record").distinct(), ["path", "record"], "left_semi"),
                  "warc-split-records")
    whole = placed.join(split, ["path", "at"], "left_anti")
    joined = (placed.join(split, ["path", "at"]).groupBy("path", "record")
              .agg(F.array_sort(F.collect_list(F.struct("at", "content"))).alias("parts"))
              .select("path", F.col("record").alias("at"), F.aggregate(
                  F.slice("parts", 2, F.size("parts")), F.get("parts", F.lit(0))["content"],
                  lambda a, x: F.concat(a, F.lit(MARK).cast("binary"), x["content"])).alias("content")))
    return parse(whole.union(joined))


def mark_revisits(records: DataFrame, record_id: str = "record_id", min_bytes: int = 0) -> DataFrame:
    """Add ``record_type`` and ``refers_to``.

    Of the records with the same payload, the one with the smallest id is the ``response`` and
    the others ``revisit`` it. Payloads under ``min_bytes`` are always responses. Of repeated
    ids, the first in the files is the response; records without an id come last.
    """
    place = F.struct(F.col(record_id).isNull().alias("none"), F.col(record_id).alias("id"), "path", "at")
    firsts = records.where(F.col("payload_bytes") >= min_bytes).groupBy(
        F.col("payload_digest").alias("digest")).agg(F.min(place).alias("first"))
    again = F.col("first").isNotNull() & (F.col("payload_bytes") >= min_bytes) & (F.col("first") != place)
    return (records.join(firsts, F.col("payload_digest") == F.col("digest"), "left")
            .withColumn("record_type", F.when(again, "revisit").otherwise("response"))
            .withColumn("refers_to", F.when(again, F.col("first.id"))).drop("digest", "first"))
