import datetime as dt
import json
import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tabulon.operators.messages import with_typed_members
from tabulon.plans import messages as M
from tabulon.plans import ratings as R
from tabulon.plans import ratings_parse as rp
from tabulon.streaming import ratings as SR

from .compare import rows_of_spark


def _split(table_path, key, parts, out_dir, prefix):
    """Write the table as ``parts`` files, grouped by the hash of ``key``."""
    table = pq.read_table(table_path)
    keys = table.column(key).to_pylist()
    buckets = [hash(k) % parts for k in keys]
    names = []
    for i in range(parts):
        mask = [b == i for b in buckets]
        name = os.path.join(out_dir, f"{prefix}_{i}.parquet")
        pq.write_table(table.filter(mask), name)
        names.append(name)
    return names


def _sorted(df):
    return sorted(rows_of_spark(df), key=repr)


def test_incremental_ingest_survives_restarts_and_redelivery(spark, odd):
    staged = tempfile.mkdtemp(prefix="stage-")
    later = tempfile.mkdtemp(prefix="later-")
    files = _split(f"{odd}/rating_lines.parquet", "src_file", 4, later, "lines")
    root, tables = tempfile.mkdtemp(prefix="ingest-"), {"table": "ingest_test", "quarantine": "ingest_test_quarantine"}
    os.link(files[0], os.path.join(staged, "lines_0.parquet"))
    os.link(files[1], os.path.join(staged, "lines_1.parquet"))
    SR.ingest_rating_files(spark, staged, root, files_per_batch=1, **tables)
    # a later delivery, plus the first file delivered again under a new name
    os.link(files[2], os.path.join(staged, "lines_2.parquet"))
    os.link(files[3], os.path.join(staged, "lines_3.parquet"))
    os.link(files[0], os.path.join(staged, "lines_0_again.parquet"))
    SR.ingest_rating_files(spark, staged, root, files_per_batch=2, **tables)
    SR.ingest_rating_files(spark, staged, root, **tables)
    lines = spark.read.parquet(f"{odd}/rating_lines.parquet")
    assert _sorted(spark.table("ingest_test")) == _sorted(rp.validate_rating_lines(lines))
    assert _sorted(spark.table("ingest_test_quarantine")) == _sorted(rp.quarantine_rating_lines(lines))


def _plain_members(value):
    """Members of a broker value by plain Python: (corrupt, user, ips, ts)."""
    try:
        found = json.loads(value or "")
    except ValueError:
        found = None
    if not isinstance(found, dict):
        return True, None, None, None
    whole = lambda v: v if type(v) is int and abs(v) < 1 << 63 else None
    ips = found.get("ips")
    return False, whole(found.get("user")), ips if isinstance(ips, list) else None, whole(found.get("ts"))


def test_odd_json_members(spark):
    # Made-up values: repeated names, numbers as text, nested elements and numbers beyond 64 bits.
    cases = {
        '{"user":1,"user":"x","ts":3,"ts":4,"ips":["a"],"ips":5}': (None, None, 4),
        '{"ips":5, "ips" : [ "b" , null ], "user":"17", "ts":1.0}': (None, ["b", None], None),
        '{"user":7,"ips":["a",1.50,1e2,{"a" : "]" , "b":[ 1]},[1,  2],true,"q\\"\\u0041"],"ts":9223372036854775808}':
            (7, ["a", "1.50", "1e2", '{"a" : "]" , "b":[ 1]}', "[1,  2]", "true", 'q"A'], None),
        '{"ips":[{"a":1,"a":2}],"user":-9223372036854775808}': (-1 << 63, ['{"a":1,"a":2}'], None),
        '{"User":1,"ips":[],"other":{"ips":["no"]},"ts":-5}': (None, [], -5),
        ' { } ': (None, None, None),
        '{"ips":["\\ud800", 1]}': (None, ["?", "1"], None),
    }
    rows = spark.createDataFrame([(v,) for v in [*cases, None, "", "[1]", '{"user":1', '{"user":1} x']], "value string")
    got = {r.value: r for r in with_typed_members(rows).collect()}
    assert {v for v, r in got.items() if r.corrupt} == {None, "", "[1]", '{"user":1', '{"user":1} x'}
    assert {v: (got[v].user, got[v].ips, got[v].ts) for v in cases} == cases


def test_ingest_query_equals_batch_validation(spark, odd):
    got = SR.ratings_incremental_ingest(spark, odd)
    assert _sorted(got) == _sorted(R.valid_ratings(spark, odd))


def test_stream_yearly_equals_batch_after_restart(spark, odd):
    staged = tempfile.mkdtemp(prefix="stage-")
    later = tempfile.mkdtemp(prefix="later-")
    files = _split(f"{odd}/rating_lines.parquet", "src_file", 3, later, "lines")
    root = tempfile.mkdtemp(prefix="yearly-")
    titles = R.movies_load(spark, odd)
    for i, f in enumerate(files):
        os.link(f, os.path.join(staged, f"lines_{i}.parquet"))
        SR.maintain_yearly_title_rating(spark, staged, titles, f"{root}/result",
                                        f"{root}/checkpoint", files_per_batch=1)
    os.link(files[1], os.path.join(staged, "lines_1_again.parquet"))
    SR.maintain_yearly_title_rating(spark, staged, titles, f"{root}/result", f"{root}/checkpoint")
    got = SR.current_yearly_title_rating(spark, f"{root}/result")
    lines = spark.read.parquet(f"{odd}/rating_lines.parquet")
    expected = R.yearly_title_average(rp.parse_rating_lines(lines), titles)
    assert _sorted(got) == _sorted(expected)


def test_stream_yearly_query(spark, odd):
    got = SR.ratings_stream_yearly(spark, odd)
    lines = spark.read.parquet(f"{odd}/rating_lines.parquet")
    expected = R.yearly_title_average(rp.parse_rating_lines(lines), R.movies_load(spark, odd))
    assert _sorted(got) == _sorted(expected)


def test_ratings_are_summed_before_they_meet_titles(spark, odd, monkeypatch):
    streams = []
    monkeypatch.setattr(SR, "maintain_aggregate", lambda sums, *_: streams.append(sums))
    SR.maintain_yearly_title_rating(spark, odd, R.movies_load(spark, odd), "unused", "unused", pattern="rating_lines.parquet")
    plan = streams[0]._jdf.queryExecution().analyzed().toString()
    assert "Join" not in plan
    # Only typed columns reach the state that tells copies of a line apart.
    below = plan[plan.index("Deduplicate"):].splitlines()[1]
    assert "Project [src_file#" in below and " movie_id#" in below and " line#" not in below


def test_yearly_ratings_follow_a_movie_to_its_new_title(spark, tmp_path):
    # Made-up feed: odd lines, a copy of a line, a movie without a title and two movies that get one title.
    feeds = {"first": [(1, "1\t1\t5\t1700000000"), (1, "1\t1\t5\t1700000000"), (2, " \r"), (3, "2\t2\tx\t1700000000"),
                       (4, "2\t2\t1\t"), (5, "3\t\t4\t1700000000"), (6, "3\t9\t4\t1700000000"), (7, "3\t3\t4\t1700000000")],
             "second": [(1, "4\t2\t2\t1700000000"), (2, "5")]}
    titles = {"first": [(1, "Old"), (2, "Two"), (3, None)], "second": [(1, "Two"), (2, "Two")]}
    seen = []
    for name, lines in feeds.items():
        seen += [(f"{name}.tsv", n, line) for n, line in lines]
        rows = spark.createDataFrame(seen, "src_file string, line_no long, line string")
        rows.where(F.col("src_file") == f"{name}.tsv").coalesce(1).write.mode("append").parquet(f"{tmp_path}/lines")
        movies = spark.createDataFrame(titles[name], "movie_id int, movie_title string")
        SR.maintain_yearly_title_rating(spark, f"{tmp_path}/lines", movies, f"{tmp_path}/result", f"{tmp_path}/checkpoint")
        got = _sorted(SR.current_yearly_title_rating(spark, f"{tmp_path}/result"))
        assert got and got == _sorted(R.yearly_title_average(rp.parse_rating_lines(rows), movies))


def _batch_counts(spark, data_dir, hourly):
    msgs = M.messages_dedup(spark, data_dir).select(
        F.from_json("value", "user bigint, ips array<string>, ts bigint").alias("m"))
    if hourly:
        msgs = msgs.where("m.ts is not null")
        keys = [F.timestamp_seconds(F.col("m.ts") - F.pmod("m.ts", F.lit(3600))).alias("hour_start")]
    else:
        keys = []
    return msgs.select(*keys, F.explode("m.ips").alias("ip")).groupBy(
        *[k for k in ["hour_start"] if hourly], "ip").agg(F.count(F.lit(1)).alias("count"))
