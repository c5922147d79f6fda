"""Corpus jobs over stored tables. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_path, stage
from ..sources.tables import read_table
from . import (clustering, exact_dedup, fill_in_middle, line_dedup, mixing, packing, personal_data, quality, simhash,
               token_files, warc)
from . import toxicity as toxic
from .words import text_or_empty


def boilerplate_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on more than one in 500 of its
    distinct pages: ``doc_id``, ``text`` and the number of lines cut."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text",
                                                           F.col("text").alias("before"))
    lines = lambda c: F.size(F.split(c, "\n")).cast("bigint")
    return line_dedup.drop_boilerplate(docs).select(
        "doc_id", "text", F.when(F.col("text") == F.col("before"), 0).otherwise(
            lines("before") - F.when(F.col("text") == "", 0).otherwise(lines("text"))).alias("n_cut"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's 64-bit fingerprint over three-word shingles and the smallest id of its
    group, linking fingerprints that differ in at most two bits."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's rule counts and whether it passes, given its source's record."""
    measured = stage(quality.measure(read_table(spark, data_dir, "documents")).select(
        F.struct("row.doc_id").alias("row"), "host", *quality.COUNTS, "base_failed", "hinted"), "measured-documents")
    return quality.judge(measured).select("row.doc_id", *quality.COUNTS, "base_failed", "host_rate", "kept")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes that weighs the sources 5, 2, 1 in turn."""
    docs = read_table(spark, data_dir, "documents")
    keyed = stage(mixing.with_keys(docs).drop("row"), "mix-keys")
    return mixing.apply_plan(keyed, mixing.mixing_plan(keyed)).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"))


def tokenizer_file() -> str:
    """The word-piece vocabulary that the jobs encode with, in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to binary files, read them back, and return each
    document's first position, number of ids and their checksum."""
    path = fresh_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file())
    return token_files.read_token_files(spark, path)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 4096 tokens."""
    return packing.packed_documents(read_table(spark, data_dir, "documents"), tokenizer_file())


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives, read them back, and tell first captures from revisits."""
    path = fresh_path(spark, "warc")
    warc.write_warc(read_table(spark, data_dir, "pages"), path)
    records = stage(warc.read_warc(spark, path, keep_payload=False).withColumn(
        "page_id", F.regexp_extract("record_id", "urn:page:(-?[0-9]+)", 1).try_cast("bigint")), "warc-pages")
    return warc.mark_revisits(records, "page_id").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score. A third of the documents, by a checksum of their ids, is
    held out: their labels are never learned from."""
    third = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    labels = read_table(spark, data_dir, "labels").where(third != 1)
    return toxic.toxicity_scores(read_table(spark, data_dir, "documents"), labels).select(
        "doc_id", F.coalesce(third == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data: strict matches per kind, a checksum of where they stand, and all
    spans including those that the labelers' votes add, secrets among them."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    count = lambda place: F.size(F.filter("base", lambda s: s["place"] == place)).cast("bigint")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{kind}") for k, kind in enumerate(personal_data.STRICT)],
        F.sha2(personal_data.describe(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        personal_data.describe(F.concat("base", "added")).alias("spans"),
        F.size("added").cast("bigint").alias("n_added"),
        F.size(F.filter("added", lambda s: s["place"] == personal_data.KINDS.index("secret"))).cast("bigint").alias("n_secret"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every usable embedding after five rounds of k-means with 40 centroids, how far it
    lies from its centroid, and the sums of these distances."""
    found, centroids = clustering.clusters(read_table(spark, data_dir, "embeddings"))
    found = stage(found, "clusters")
    # One row per centroid, so these tables stay small whatever the number of vectors.
    spread = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = [(k, own, sum(spread.values()), clustering.centroid_checksum(centroids[k])) for k, own in spread.items()]
    named = spark.createDataFrame(about, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.withColumnRenamed("id", "vec_id").join(F.broadcast(named), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the id that stays of all documents with the same text, white space aside."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", F.sha2(exact_dedup.single_spaced(
        text_or_empty("text")).cast("binary"), 256).alias("text_sha256"))
    return exact_dedup.exact_duplicates(docs).select("row.doc_id", "keep_id", "group_size", "kept", "row.text_sha256")


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half of all documents rearranged to prefix, suffix and middle, with checksums of the result and of
    the text that is restored from it."""
    found = fill_in_middle.fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    checksum = lambda c: F.sha2(c.cast("binary"), 256)
    return found.select(
        "row.doc_id", "n", "form", "prefix_chars", "middle_chars", checksum(F.col("output")).alias("output_sha256"),
        checksum(fill_in_middle.restored(F.col("output"), F.col("form"))).alias("restored_sha256"))
