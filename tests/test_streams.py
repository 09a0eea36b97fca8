"""Streaming jobs over a manifest that lands in two parts, with a restart."""

import datetime as dt
import os


from carefeed.streaming import arrivals, jobs

UTC = dt.timezone.utc

# Made-up deliveries: a late file, a resend, a file with a reject and a
# file whose lines never arrive.
MANIFEST = [
    ("a", "S1", dt.date(2024, 1, 1), dt.datetime(2024, 1, 2, 6, 10, tzinfo=UTC), None),
    ("b", "S1", dt.date(2024, 1, 1), dt.datetime(2024, 1, 2, 6, 50, tzinfo=UTC), None),
    ("c", "S2", dt.date(2024, 1, 1), dt.datetime(2024, 1, 9, 0, 0, tzinfo=UTC), None),
    ("a_r1", "S1", dt.date(2024, 1, 1), dt.datetime(2024, 1, 5, 1, 0, tzinfo=UTC), "a"),
    ("e", "S2", dt.date(2024, 1, 2), dt.datetime(2024, 1, 3, 9, 0, tzinfo=UTC), None),
]
LINES = {
    "a": ["|H|x", "|D|Ana|1|20200101|20230101|FLU|Kim|KA|IND|19900101|A", "|D|Bo|2|20200101||FLU|Kim|KA|USA|19900101|I"],
    "b": ["|D|Ana|1|20200101|20230601|FLU|Kim|KA|IND|19900101|A", "|D|Cy|3|20200132||FLU|Kim|KA|IND|19900101|A"],
    "c": ["|D|Di|4|20200101||FLU|Kim|KA|AUS|19900101|A"],
    "a_r1": ["|D|Ana|1|20200101|20230101|FLU|Kim|KA|IND|19900101|A"],
}


def _tables(spark):
    files = spark.createDataFrame(MANIFEST, "feed_file string, site_code string, feed_date date, received_at timestamp, resend_of string")
    rows, n = [], 0
    for f, values in LINES.items():
        for i, v in enumerate(values):
            n += 1
            rows.append((n, f, i + 1, v))
    lines = spark.createDataFrame(rows, "line_id long, feed_file string, line_no int, value string")
    return files, lines


def _run(spark, workdir, start):
    files, lines = _tables(spark)
    landing = os.path.join(workdir, "landing")
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    ordered = files.orderBy("received_at").collect()
    lines_of = arrivals.table_lines(lines)
    for phase in (ordered[:2], ordered[2:]):
        for row in phase:
            spark.createDataFrame([row], files.schema).coalesce(1).write.mode("append").parquet(landing)
        start(arrivals.manifest_stream(spark, landing, 1), lines_of, out, ck)
    # A restart with nothing new must change nothing.
    start(arrivals.manifest_stream(spark, landing, 1), lines_of, out, ck)
    return out


def test_stage_arrivals_exactly_once(spark, workdir):
    out = _run(spark, workdir, jobs.stage_arrivals)
    staged = sorted((r["feed_file"], r["customer_id"]) for r in jobs.staged_rows(spark, out).collect())
    assert staged == [("a", "1"), ("a", "2"), ("a_r1", "1"), ("b", "1"), ("c", "4")]
    rejects = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert [(r["feed_file"], r["reject_reason"]) for r in rejects] == [("b", "bad_open_date")]


def test_daily_counts_leave_out_late_files(spark, workdir):
    out = _run(spark, workdir, jobs.count_daily)
    got = sorted(tuple(r) for r in jobs.daily_counts(spark, out).collect())
    assert got == [("S1", dt.date(2024, 1, 1), 3, 4), ("S2", dt.date(2024, 1, 2), 1, 0)]
    assert [r["feed_file"] for r in jobs.late_arrivals(spark, out).collect()] == ["c"]


def test_monitor_counts_per_arrival_hour(spark, workdir):
    out = _run(spark, workdir, jobs.monitor_quality)
    got = {(r["site_code"], r["window_start"].hour): (r["staged_lines"], r["skipped_lines"], r["rejected_lines"]) for r in jobs.quality_by_hour(spark, out).collect()}
    assert got == {("S1", 6): (3, 1, 1), ("S2", 0): (1, 0, 0), ("S1", 1): (1, 0, 0)}


def test_customer_state_keeps_last_line_in_arrival_order(spark, workdir):
    out = _run(spark, workdir, jobs.track_customers)
    state = {r["customer_id"]: r for r in jobs.current_customers(spark, out).collect()}
    assert set(state) == {"1", "2", "4"}
    # "b" arrives after "a" but before its resend "a_r1".
    assert state["1"]["feed_file"] == "a_r1" and state["1"]["updates"] == 3
    assert state["1"]["last_consulted_date"] == dt.date(2020, 1, 1)
    assert state["2"]["updates"] == 1


def test_stream_results_do_not_depend_on_batch_size(spark, workdir):
    files, lines = _tables(spark)
    landing = os.path.join(workdir, "landing")
    files.coalesce(1).write.parquet(landing)
    out = os.path.join(workdir, "out")
    jobs.count_daily(arrivals.manifest_stream(spark, landing, 100), arrivals.table_lines(lines), out, os.path.join(workdir, "ck"))
    got = sorted(tuple(r) for r in jobs.daily_counts(spark, out).collect())
    assert got == [("S1", dt.date(2024, 1, 1), 3, 4), ("S2", dt.date(2024, 1, 2), 1, 0)]


def test_replayed_batch_is_read_once(spark, workdir):
    from pyspark.sql import types as T

    folder = os.path.join(workdir, "partials")
    df = spark.createDataFrame([("S1", 3)], "site_code string, n long")
    arrivals.batch_output(df, folder, 0)
    arrivals.batch_output(df, folder, 0)
    arrivals.batch_output(df, folder, 1)
    schema = T.StructType([T.StructField("site_code", T.StringType()), T.StructField("n", T.LongType()), T.StructField("batch_id", T.LongType())])
    got = sorted(tuple(r) for r in arrivals.read_batches(spark, schema, folder).collect())
    assert got == [("S1", 3, 0), ("S1", 3, 1)]


def test_stage_arrivals_from_text_files(spark, workdir):
    inbound = os.path.join(workdir, "inbound")
    os.makedirs(inbound)
    paths = []
    for name, values in LINES.items():
        path = os.path.join(inbound, f"{name}.txt")
        with open(path, "w") as f:
            f.write("\n".join(values) + "\n")
        paths.append(path)
    manifest = [(p, "S1", dt.date(2024, 1, 1), dt.datetime(2024, 1, 2, i, 0, tzinfo=UTC), None) for i, p in enumerate(paths)]
    files = spark.createDataFrame(manifest, "feed_file string, site_code string, feed_date date, received_at timestamp, resend_of string")
    landing = os.path.join(workdir, "landing")
    files.coalesce(1).write.parquet(landing)
    out = os.path.join(workdir, "out")
    jobs.stage_arrivals(arrivals.manifest_stream(spark, landing, 10), arrivals.text_lines(spark), out, os.path.join(workdir, "ck"))
    staged = jobs.staged_rows(spark, out).collect()
    assert sorted((os.path.basename(r["feed_file"]), r["customer_id"]) for r in staged) == [
        ("a.txt", "1"), ("a.txt", "2"), ("a_r1.txt", "1"), ("b.txt", "1"), ("c.txt", "4")
    ]
