"""Jobs over the broker topic of client-address messages (``broker_messages``).

A message value is JSON: ``{"user": <int>, "ips": [<address>...], "ts": <epoch seconds>}``.
Every job takes ``(spark, data_dir)``.

Conventions shared by the jobs:

* *records* are de-duplicated on (topic, topic_partition, msg_offset): a re-delivered record
  is an identical copy;
* a message *counts* when its value is a JSON object whose ``ips`` member is an array
  (and, where a job says so, whose ``user`` and/or ``ts`` members are JSON integers);
* an *address* is an array element with surrounding blanks removed and lower-cased; null
  and empty elements are ignored.

One address carries about a tenth of all elements, and users are heavy-tailed, so every
per-address and per-user figure is built from aggregations whose partial (map-side) phase
absorbs hot keys, or from operators that split hot groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import ipv4_subnet24, normalise_address
from ..functions.time import epoch_to_timestamp, usable_epoch
from ..operators.graph import min_label_components
from ..operators.messages import is_corrupt_json_object, json_element_counts, parse_object
from ..operators.two_sided import network_rank
from ..session import stage
from ..sources.tables import BROKER_MESSAGES, read_table

RECORD_KEYS = ["topic", "topic_partition", "msg_offset"]

# Inactivity gap (seconds) that ends a user's session.
SESSION_GAP_SECONDS = 1800


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BROKER_MESSAGES)


def dedup_records(messages: DataFrame) -> DataFrame:
    """One row per (topic, topic_partition, msg_offset).

    Re-delivered copies are identical rows, so a plain ``distinct`` keeps one of each: a
    hash aggregation keyed on the columns, with no aggregate buffer to force a sort.
    """
    return messages.distinct()


def messages_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker records with re-delivered copies removed."""
    return dedup_records(_messages(spark, data_dir))


def ip_occurrence_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every ``ips`` element over all records as read (copies included);
    elements are counted exactly as written, a null element being one group."""
    return json_element_counts(_messages(spark, data_dir), "value", "ips", "ip")


def message_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record: partition, offset, integer user, array size and a corrupt flag."""
    parsed = parse_object("value")
    return _messages(spark, data_dir).select(
        "topic_partition", "msg_offset",
        parsed["user"].alias("user"),
        F.size(parsed["ips"]).alias("_size"),
        is_corrupt_json_object("value").alias("corrupt"),
    ).select("topic_partition", "msg_offset", "user",
             F.when(F.col("_size") >= 0, F.col("_size")).alias("ip_count"), "corrupt")


def parsed_messages(spark: SparkSession, data_dir: str, need_user: bool = True,
                    need_ts: bool = False, need_ips: bool = True) -> DataFrame:
    """De-duplicated records parsed to ``record, user, ts, ips`` and filtered to the
    messages that count under the given rules."""
    parsed = dedup_records(_messages(spark, data_dir).select(*RECORD_KEYS, "value")).select(
        F.struct(*RECORD_KEYS).alias("record"),
        parse_object("value").alias("m"))
    out = parsed.select("record", F.col("m.user").alias("user"), usable_epoch("m.ts").alias("ts"),
                        F.col("m.ips").alias("ips"))
    if need_ips:
        out = out.where(F.col("ips").isNotNull())
    if need_user:
        out = out.where(F.col("user").isNotNull())
    if need_ts:
        out = out.where(F.col("ts").isNotNull())
    return out


def address_rows(messages: DataFrame) -> DataFrame:
    """One row per usable address occurrence: the message's columns plus ``address``."""
    exploded = messages.select("*", F.explode("ips").alias("_element")).drop("ips")
    return (exploded.withColumn("address", normalise_address(F.col("_element")))
            .drop("_element").where(F.col("address").isNotNull()))


def ip_user_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address: distinct users, distinct records and total occurrences.

    Occurrences are first summed per (address, record), so a hot address spreads over
    many groups before the per-address step, which then sees one row per record.
    """
    occ = address_rows(parsed_messages(spark, data_dir))
    per_record = occ.groupBy("address", "record", "user").agg(F.count(F.lit(1)).alias("_occ"))
    return per_record.groupBy("address").agg(
        F.countDistinct("user").alias("users"),
        F.count(F.lit(1)).alias("messages"),
        F.sum("_occ").alias("occurrences"))


def ip_first_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address: first and last event time (``ts``) of messages carrying it."""
    occ = address_rows(parsed_messages(spark, data_dir, need_user=False, need_ts=True))
    return occ.groupBy("address").agg(
        epoch_to_timestamp(F.min("ts")).alias("first_seen"),
        epoch_to_timestamp(F.max("ts")).alias("last_seen"))


def user_ip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: distinct addresses (0 when none is usable) and distinct records."""
    msgs = parsed_messages(spark, data_dir)
    exploded = msgs.select("user", F.posexplode_outer("ips").alias("_place", "_e"))
    # Records are unique, so each is counted where its array starts.
    return exploded.groupBy("user").agg(
        F.countDistinct(normalise_address(F.col("_e"))).alias("addresses"),
        F.count_if(F.coalesce(F.col("_place"), F.lit(0)) == 0).alias("messages"))


def ip_subnet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per IPv4 /24 network: occurrences, distinct addresses and distinct users."""
    occ = address_rows(parsed_messages(spark, data_dir)).withColumn(
        "subnet", ipv4_subnet24(F.col("address"))).where(F.col("subnet").isNotNull())
    return occ.groupBy("subnet").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.countDistinct("address").alias("addresses"),
        F.countDistinct("user").alias("users"))


def top_ips(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent addresses, ties at the cut-off kept."""
    occ = address_rows(parsed_messages(spark, data_dir, need_user=False))
    counts = occ.groupBy("address").agg(F.count(F.lit(1)).alias("occurrences"))
    # The k largest distinct counts are few, however many addresses share them.
    levels = (counts.groupBy("occurrences").agg(F.count(F.lit(1)).alias("_tied"))
              .orderBy(F.desc("occurrences")).limit(k))
    ahead = Window.orderBy(F.desc("occurrences")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = levels.select("occurrences", (F.coalesce(F.sum("_tied").over(ahead), F.lit(0)) + 1)
                          .cast("int").alias("rank")).where(F.col("rank") <= k)
    return counts.join(ranks, "occurrences").select("rank", "address", "occurrences")


def approx_distinct_ips(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct addresses (HyperLogLog++; relative error ``rsd``)."""
    occ = address_rows(parsed_messages(spark, data_dir, need_user=False))
    return occ.agg(F.approx_count_distinct("address", rsd).alias("distinct_ips"))


def approx_heavy_ips(spark: SparkSession, data_dir: str, share: float = 0.01,
                     tracked: int = 10_000) -> DataFrame:
    """Addresses carrying at least ``share`` of all occurrences, from a mergeable frequency
    sketch that tracks at most ``tracked`` addresses."""
    occ = address_rows(parsed_messages(spark, data_dir, need_user=False))
    top = F.call_function("approx_top_k", F.col("address"), F.lit(int(2 / share)), F.lit(tracked))
    found = occ.agg(top.alias("top"), F.count(F.lit(1)).alias("total"))
    return (found.select("total", F.inline("top").alias("address", "est_occurrences"))
            .where(F.col("est_occurrences") >= share * F.col("total")).drop("total"))


def user_sessions(spark: SparkSession, data_dir: str,
                  gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each user's messages grouped into sessions separated by more than ``gap_seconds``
    of inactivity, with session bounds, record count and distinct addresses.

    Messages are first summarised per (user, gap-sized time bucket). All messages of a
    bucket lie within one gap of each other, so only a bucket's first message can open
    a session, and it does exactly when the user's previous active bucket ended more
    than a gap earlier. The per-user window therefore runs over bucket summaries, whose
    number is bounded by the time span, not by how many messages a user sends.
    """
    msgs = stage(parsed_messages(spark, data_dir, need_user=True, need_ts=True, need_ips=False)
                 .withColumn("_bucket", F.floor(F.col("ts") / F.lit(gap_seconds))),
                 "session-messages")
    buckets = msgs.groupBy("user", "_bucket").agg(F.min("ts").alias("_first"),
                                                   F.max("ts").alias("_last"))
    by_user = Window.partitionBy("user").orderBy("_bucket")
    prev_last = F.lag("_last").over(by_user)
    opens = prev_last.isNull() | (F.col("_first") - prev_last > F.lit(gap_seconds))
    flagged = buckets.withColumn("_opens", opens)
    session_of = F.max(F.when(F.col("_opens"), F.col("_bucket"))).over(
        by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sessions = flagged.select("user", "_bucket", session_of.alias("_session"))
    tagged = msgs.join(sessions, ["user", "_bucket"], "inner")
    exploded = tagged.select("user", "_session", "ts", "record",
                             F.explode_outer("ips").alias("_e"))
    return exploded.groupBy("user", "_session").agg(
        epoch_to_timestamp(F.min("ts")).alias("session_start"),
        epoch_to_timestamp(F.max("ts")).alias("session_end"),
        F.countDistinct("record").alias("messages"),
        F.countDistinct(normalise_address(F.col("_e"))).alias("addresses"),
    ).drop("_session")


def shared_ip_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users linked through shared addresses, grouped into connected components; each
    user gets the least user id of its component and the component's size."""
    msgs = stage(parsed_messages(spark, data_dir), "component-messages")
    users = msgs.select("user").distinct()
    edges = address_rows(msgs).select("user", "address").distinct()
    labels = min_label_components(users, edges, "user", "address")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component", "inner").select("user", "component", "component_size")


def user_cross_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user id found in either feed: valid ratings and distinct rated movies, next to
    broker messages (with an integer user) and distinct normalised addresses.

    Each side is reduced to one row per user before a full outer join on the shared id.
    """
    from .ratings import valid_ratings

    rated = valid_ratings(spark, data_dir).groupBy(
        F.col("user_id").cast("bigint").alias("user_id")).agg(
        F.count(F.lit(1)).alias("ratings"), F.countDistinct("movie_id").alias("movies"))
    msgs = parsed_messages(spark, data_dir, need_user=True, need_ips=False)
    sent = msgs.groupBy(F.col("user").alias("user_id")).agg(
        F.count(F.lit(1)).alias("messages"))
    addresses = (address_rows(msgs.where(F.col("ips").isNotNull()))
                 .groupBy(F.col("user").alias("user_id"))
                 .agg(F.countDistinct("address").alias("addresses")))
    activity = sent.join(addresses, "user_id", "left")
    joined = rated.join(activity, "user_id", "full_outer")
    return joined.select(
        "user_id",
        F.coalesce("ratings", F.lit(0)).alias("ratings"),
        F.coalesce("movies", F.lit(0)).alias("movies"),
        F.coalesce("messages", F.lit(0)).alias("messages"),
        F.coalesce("addresses", F.lit(0)).alias("addresses"))


def broker_partition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: records as read, distinct records, re-delivered copies,
    corrupt values, the offset range with the number of offsets missing inside it, and
    the first and last broker time, for monitoring the topic's delivery.

    Copies are counted per (partition, offset) first, so each partition's figures come
    from one row per offset.
    """
    per_offset = _messages(spark, data_dir).groupBy(*RECORD_KEYS).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max(is_corrupt_json_object("value").cast("int")).alias("_corrupt"),
        F.min("broker_ts").alias("_first_ts"), F.max("broker_ts").alias("_last_ts"))
    return per_offset.groupBy("topic", "topic_partition").agg(
        F.sum("_copies").alias("records"),
        F.count(F.lit(1)).alias("distinct_records"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("redelivered"),
        F.sum("_corrupt").cast("bigint").alias("corrupt"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        (F.max("msg_offset") - F.min("msg_offset") + 1 - F.count(F.lit(1))).alias("missing_offsets"),
        F.min("_first_ts").alias("first_broker_ts"),
        F.max("_last_ts").alias("last_broker_ts"))


def address_user_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """How central every address and user is in the network of who used which address, so that the
    addresses that matter most come first when sorted by ``score``."""
    used = address_rows(parsed_messages(spark, data_dir)).select("user", "address")
    users, addresses = network_rank(used, "user", "address")
    node = lambda kind, name: (F.lit(kind).alias("kind"), F.col(name).cast("string").alias("node"), "neighbours", "score")
    return addresses.select(*node("address", "address")).union(users.select(*node("user", "user")))


def address_rating_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address: how its users rate movies, next to what all other users give the same movies.

    A user's ratings are summed before they meet addresses, so a user with many of both costs one row
    per address.
    """
    from .ratings import user_movie_latest

    latest = stage(user_movie_latest(spark, data_dir).select("user_id", "movie_id", "rating"), "latest-ratings")
    movies = stage(latest.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum")).where("_n > 1"),
                   "movie-sums")
    others = (F.col("_sum") - F.col("rating")) / (F.col("_n") - 1)
    users = latest.join(movies, "movie_id").groupBy(F.col("user_id").cast("bigint").alias("user")).agg(
        F.count(F.lit(1)).alias("_ratings"), F.sum("rating").alias("_given"), F.sum(others).alias("_expected"))
    used = address_rows(parsed_messages(spark, data_dir)).select("user", "address").distinct()
    return used.join(users, "user").groupBy("address").agg(
        F.count(F.lit(1)).alias("users"), F.sum("_ratings").alias("ratings"),
        (F.sum("_given") / F.sum("_ratings")).alias("average_rating"),
        (F.sum("_expected") / F.sum("_ratings")).alias("expected_rating"))
