"""Load jobs on small tables the tests build: sinks, failures, reruns, rejects."""

import datetime as dt
import os

import pytest

from carefeed.operators import constraints, records
from carefeed.operators.quality import quality_profile
from carefeed.plans import jobs, merge, resumable
from carefeed.schema import DEFAULT_ROUTES, STAGING_SCHEMA
from carefeed.sources import catalog
from carefeed.sources.storage import (
    jdbc_table,
    parquet_table,
    read_country_tables,
    read_feed_text,
    read_staging,
    write_country_tables,
)

AS_OF = dt.date(2024, 3, 15)

# Made up for the test: a header, five detail records and a trailer.
CLEAN = [
    "|H|Customer_Name|Customer_Id|Open_Date|Last_Consulted_Date|Vaccination_Id|Dr_Name|State|Country|DOB|Is_Active",
    "|D|Leela Rao|700000001|20190401|20240101|FLU|Iyer|KA|ind|19900315|A",
    "|D|Tom Webb|700000002|20230228||HEPB|Shaw|NSW|AUS|20010316|I",
    "|D|Rosa Diaz|700000003|20240314|20240314|MMR|Lee|TX|Usa|20240101|A",
    "|D|Bo Lind|700000004|20200110|20200111|FLU|Kim|ON|CAN|19800101|A",
    "|D|Ida Berg|000000000|20200110|20200111|FLU|Kim|AB|SWE|19800101|A",
    "|T|5",
]


def _lines(spark, values, feed_file="inbound/X/20240101/a.txt"):
    rows = [(i + 1, feed_file, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id long, feed_file string, line_no int, value string")


def test_load_staging_counts_and_quarantine(spark, workdir):
    lines = _lines(spark, CLEAN + ["", "|D|Ana|22"])
    staging, quarantine = parquet_table(f"{workdir}/s"), parquet_table(f"{workdir}/q")
    report = jobs.load_staging(lines, staging, quarantine)
    assert report == jobs.StagingLoadReport(lines=9, staged=5, skipped=2, rejected=2)
    assert read_staging(spark, staging).count() == 5
    reasons = sorted(r["reject_reason"] for r in spark.read.parquet(quarantine.path).collect())
    assert reasons == ["no_record_tag", "too_few_fields"]


def test_fail_fast_appends_nothing(spark, workdir):
    staging = parquet_table(f"{workdir}/s")
    jobs.load_staging(_lines(spark, CLEAN), staging, on_malformed="fail")
    assert read_staging(spark, staging).count() == 5
    with pytest.raises(jobs.MalformedFeedError, match="bad_dob") as err:
        jobs.load_staging(_lines(spark, CLEAN + ["|D|Ana|27|20200110|20240220|FLU|Kim|KA|IND|15031990|A"]), staging, on_malformed="fail")
    assert "Ana" not in str(err.value)
    assert read_staging(spark, staging).count() == 5


def test_fail_fast_under_count(spark):
    from carefeed.operators import ingest

    df = ingest.parse_lines(_lines(spark, CLEAN + ["   "]), on_malformed="fail")
    with pytest.raises(Exception, match="no_record_tag"):
        df.count()
    assert ingest.parse_lines(_lines(spark, CLEAN), on_malformed="fail").count() == 5


def test_fail_fast_on_clean_files_of_shared_feed(spark, small):
    from carefeed.operators import ingest
    from carefeed.sources.tables import TableSet

    t = TableSet(spark, small)
    bad_files = ingest.feed_rejects(t.feed_lines, keep=("feed_file",)).select("feed_file").distinct()
    clean = t.feed_lines.join(bad_files, "feed_file", "left_anti")
    expected = ingest.parse_lines(clean).count()
    root = f"{spark.conf.get('spark.checkpoint.dir')}/clean-{os.getpid()}-{expected}"
    report = jobs.load_staging(clean, parquet_table(root), on_malformed="fail")
    assert report.rejected == 0 and report.staged == expected


def test_reruns_compound(spark, workdir):
    staging, target = parquet_table(f"{workdir}/s"), parquet_table(f"{workdir}/c")
    lines = _lines(spark, CLEAN)
    for n in (1, 2, 3):
        jobs.run_full_load(spark, lines, staging, target, as_of=AS_OF)
        counts = {r["table_name"]: r["rows_after"] for r in jobs.table_counts(spark, staging, target).collect()}
        assert counts["customer_staging_ab"] == 5 * n
        for t in ("table_india_ab", "table_australia_ab", "table_usa_ab"):
            assert counts[t] == n * (n + 1) // 2


def test_header_only_file_loads_nothing(spark, workdir):
    staging, target = parquet_table(f"{workdir}/s"), parquet_table(f"{workdir}/c")
    report = jobs.run_full_load(spark, _lines(spark, CLEAN[:1]), staging, target, as_of=AS_OF)
    assert report.staged == 0
    assert read_country_tables(spark, target).count() == 0


def _staging_rows(spark, rows):
    return spark.createDataFrame(rows, STAGING_SCHEMA)


def _row(name="Ana", cid="1", country="IND", active=True, od=dt.date(2020, 1, 1), dob=dt.date(1990, 1, 1)):
    return (name, cid, od, None, "FLU", "Kim", "KA", country, dob, active)


def test_conform_maps_null_flag_and_refuses_missing_dates(spark):
    df = records.conform_staging(_staging_rows(spark, [_row(active=None)]))
    assert df.first()["is_active"] is False
    broken = _staging_rows(spark, [_row(), _row(country=None, od=None)])
    with pytest.raises(Exception, match="without open_date or dob"):
        records.conform_staging(broken).count()
    with pytest.raises(Exception, match="without open_date or dob"):
        records.country_rows(broken, AS_OF).count()


RULES = [
    constraints.ColumnRule("table_india_ab", "customer_id", True, 18, True),
    constraints.ColumnRule("table_india_ab", "customer_name", False, 5, False),
]


def _checked(spark, rows, existing=None):
    routed = records.country_rows(_staging_rows(spark, rows), AS_OF)
    out = constraints.split_rejects(routed, RULES, existing)
    return sorted((r["customer_id"], r["customer_name"], r["reject_reason"] or "") for r in out.collect())


def test_rejects_length(spark):
    got = _checked(spark, [_row(cid="1"), _row(cid="2"), _row(cid="3", name="Alexandra")])
    assert got == [("1", "Ana", ""), ("2", "Ana", ""), ("3", "Alexandra", "too_long")]


def test_identical_rows_without_key_both_load(spark):
    routed = records.country_rows(_staging_rows(spark, [_row(), _row()]), AS_OF)
    out = constraints.split_rejects(routed, [constraints.ColumnRule("table_india_ab", "customer_id", True, 18, False)])
    assert [r["reject_reason"] for r in out.collect()] == [None, None]


def test_identical_rows_with_key_one_loads(spark):
    assert _checked(spark, [_row(), _row()]) == [("1", "Ana", ""), ("1", "Ana", "duplicate_key")]


def test_key_already_present_is_refused(spark):
    existing = spark.createDataFrame([("table_india_ab", "1")], "target_table string, customer_id string")
    assert _checked(spark, [_row(cid="1"), _row(cid="9")], existing) == [("1", "Ana", "duplicate_key"), ("9", "Ana", "")]


def test_null_key_is_not_null_reject(spark):
    assert _checked(spark, [_row(cid=None)]) == [(None, "Ana", "not_null")]


def test_many_copies_expand_in_blocks(spark):
    from carefeed.operators.multiset import expand_copies

    df = spark.createDataFrame([("a", 10_000), ("b", 1), ("c", 0)], "k string, n long")
    got = {r["k"]: r["count"] for r in expand_copies(df, "n", block=64).groupBy("k").count().collect()}
    assert got == {"a": 10_000, "b": 1}


def test_checked_load_writes_both_sides(spark, workdir):
    staging = parquet_table(f"{workdir}/s")
    _staging_rows(spark, [_row(cid="1"), _row(cid="1", name="Bo"), _row(cid="2", name="Alexandra")]).write.parquet(staging.path)
    target, rejects = parquet_table(f"{workdir}/c"), parquet_table(f"{workdir}/r")
    jobs.load_countries_checked(spark, staging, target, RULES, rejects, as_of=AS_OF)
    loaded = sorted(r["customer_name"] for r in read_country_tables(spark, target).collect())
    refused = sorted((r["customer_name"], r["reject_reason"]) for r in spark.read.parquet(rejects.path).collect())
    assert loaded == ["Ana"]
    assert refused == [("Alexandra", "too_long"), ("Bo", "duplicate_key")]


def test_jdbc_round_trip_keeps_types_and_nulls(spark, workdir):
    url = f"jdbc:derby:memory:case{os.getpid()};create=true"
    target = jdbc_table(url, driver="org.apache.derby.jdbc.EmbeddedDriver", pushDownPredicate="false")
    staging = parquet_table(f"{workdir}/s")
    rows = [_row(cid="000123"), (None, "000124", dt.date(2020, 1, 1), None, None, None, None, "usa", dt.date(1990, 1, 1), None)]
    _staging_rows(spark, rows).write.parquet(staging.path)
    jobs.load_countries(spark, staging, target, AS_OF)
    jobs.load_countries(spark, staging, target, AS_OF)
    got = read_country_tables(spark, target).collect()
    assert len(got) == 4
    usa = [r for r in got if r["target_table"] == "table_usa_ab"][0]
    assert usa["customer_id"] == "000124" and usa["customer_name"] is None and usa["open_date"] == dt.date(2020, 1, 1)
    assert usa["is_active"] is False and usa["last_consulted_date"] is None
    assert "***" in repr(jdbc_table(url, password="secret")) and "secret" not in repr(jdbc_table(url, password="secret"))


def test_text_feed_scan(spark, workdir):
    path = os.path.join(workdir, "feed.txt")
    with open(path, "w", newline="") as f:
        f.write("\r\n".join(CLEAN) + "\r\n")
    lines = read_feed_text(spark, path)
    assert lines.count() == len(CLEAN)
    staged = jobs.load_staging(lines, parquet_table(f"{workdir}/s"))
    assert staged.staged == 5


def test_resumable_load_after_stops(spark, workdir):
    files = spark.createDataFrame([(f"f{i}",) for i in range(6)], "feed_file string")
    values = []
    for i in range(6):
        values += [(f"f{i}", v) for v in CLEAN]
    lines = spark.createDataFrame(
        [(n, f, n, v) for n, (f, v) in enumerate(values)], "line_id long, feed_file string, line_no int, value string"
    )
    root = f"{workdir}/r"
    assert resumable.load_new_files(spark, lines, files, root, commits=3, stop_after=1) == 1
    first = resumable.committed_staging(spark, root).count()
    assert 0 < first < 30
    resumable.load_new_files(spark, lines, files, root, commits=3)
    resumable.load_new_files(spark, lines, files, root, commits=3)
    staged = resumable.committed_staging(spark, root)
    assert staged.count() == 30 and staged.select("line_id").distinct().count() == 30


def test_incremental_country_load_shares_the_country_tables(spark, workdir):
    staging, target, ck = f"{workdir}/staging", parquet_table(f"{workdir}/out"), f"{workdir}/ck"

    def stored():
        return sorted(r["customer_id"] for r in read_country_tables(spark, target).collect())

    write_country_tables(records.country_rows(_staging_rows(spark, [_row(cid="0")]), AS_OF), target)
    _staging_rows(spark, [_row(cid="1"), _row(cid="1")]).write.mode("append").parquet(staging)
    resumable.load_new_staging_rows(spark, staging, target, ck, AS_OF)
    resumable.load_new_staging_rows(spark, staging, target, ck, AS_OF)
    assert stored() == ["0", "1", "1"]
    _staging_rows(spark, [_row(cid="2", country="AUS")]).write.mode("append").parquet(staging)
    resumable.load_new_staging_rows(spark, staging, target, ck, AS_OF)
    write_country_tables(records.country_rows(_staging_rows(spark, [_row(cid="3")]), AS_OF), target)
    assert stored() == ["0", "1", "1", "2", "3"]

    # A stop after the write and before its commit: the last batch runs again.
    last = max((f for f in os.listdir(f"{ck}/commits") if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        os.remove(f"{ck}/commits/{name}")
    resumable.load_new_staging_rows(spark, staging, target, ck, AS_OF)
    assert stored() == ["0", "1", "1", "2", "3"]


def test_quality_profile_of_an_empty_table(spark):
    profile = quality_profile(_staging_rows(spark, [_row()]).limit(0)).collect()
    assert len(profile) == 10 and all(r["rows"] == r["nulls"] == r["distinct_values"] == 0 for r in profile)


def test_upsert_replaces_keys_and_keeps_the_rest(spark, workdir):
    current = records.country_rows(_staging_rows(spark, [_row(cid="1", name="Old"), _row(cid="1", name="Old"), _row(cid="7")]), AS_OF)
    fresh = _staging_rows(spark, [_row(cid="1", name="New"), (("Newer", "1", dt.date(2021, 1, 1), None, "FLU", "Kim", "KA", "IND", dt.date(1990, 1, 1), True)), _row(cid="8")])
    tables = {name: f"{name}_upserted" for name in DEFAULT_ROUTES.values()}
    catalog.replace_country_tables(current, tables, f"{workdir}/before")
    for turn in range(2):
        merge.upsert_countries(spark, fresh, tables, f"{workdir}/{turn}", AS_OF)
        got = sorted((r["customer_id"], r["customer_name"]) for r in catalog.read_country_tables(spark, tables).collect())
        assert got == [("1", "Newer"), ("7", "Ana"), ("8", "Ana")]
    merge.refresh_countries(spark, tables, f"{workdir}/later", "2034-03-15")
    ages = {r["age"] for r in catalog.read_country_tables(spark, tables).collect()}
    assert ages == {r["age"] + 10 for r in current.collect()}


def test_route_table_enables_new_country(spark):
    routes = spark.createDataFrame(
        [("IND", "table_india_ab", True), ("PHIL", "table_philippines_ab", True), ("AUS", "table_australia_ab", False), ("", "table_usa_ab", True)],
        "country_code string, target_table string, enabled boolean",
    )
    rows = _staging_rows(spark, [_row(country="phil"), _row(country="Phil"), _row(country="AUS"), _row(country=None), _row(country=""), _row(country="ind")])
    got = sorted(r["target_table"] for r in records.route_by_table(records.conform_staging(rows), routes).collect())
    assert got == ["table_india_ab", "table_philippines_ab", "table_philippines_ab"]


def test_staging_over_jdbc_round_trip(spark, workdir):
    url = f"jdbc:derby:memory:staging{os.getpid()};create=true"
    staging = jdbc_table(
        url, "customer_staging_ab", driver="org.apache.derby.jdbc.EmbeddedDriver", pushDownPredicate="false"
    )
    report = jobs.load_staging(_lines(spark, CLEAN), staging)
    assert report.staged == 5
    split = jdbc_table(
        url,
        "customer_staging_ab",
        driver="org.apache.derby.jdbc.EmbeddedDriver",
        pushDownPredicate="false",
        partitionColumn="open_date",
        lowerBound="2000-01-01",
        upperBound="2030-01-01",
        numPartitions="4",
    )
    df = read_staging(spark, split)
    assert df.count() == 5 and df.schema == STAGING_SCHEMA
    assert sorted(r["customer_id"] for r in df.collect()) == sorted(["000000000", *[f"70000000{i}" for i in range(1, 5)]])
    target = parquet_table(f"{workdir}/c")
    jobs.load_countries(spark, staging, target, AS_OF)
    assert read_country_tables(spark, target).count() == 3
    with pytest.raises(jobs.MalformedFeedError):
        jobs.load_staging(_lines(spark, CLEAN + [""]), staging, on_malformed="fail")
    assert read_staging(spark, staging).count() == 5


def test_fanout_appends_one_folder_per_table(spark, workdir):
    staging, target = parquet_table(f"{workdir}/s"), parquet_table(f"{workdir}/c")
    _staging_rows(spark, [_row(cid="1"), _row(cid="2", country="aus"), _row(cid="3", country="PHIL")]).write.parquet(staging.path)
    jobs.load_countries(spark, staging, target, AS_OF)
    assert sorted(p for p in os.listdir(target.path) if p.startswith("target_table=")) == [
        "target_table=table_australia_ab", "target_table=table_india_ab"
    ]
    jobs.load_countries(spark, staging, target, AS_OF)
    rows = read_country_tables(spark, target).collect()
    assert sorted(r["customer_id"] for r in rows) == ["1", "1", "2", "2"]
    assert {r["country"] for r in rows} == {"IND", "aus"}


def test_audit_written_only_when_asked(spark, workdir):
    staging, target = parquet_table(f"{workdir}/s"), parquet_table(f"{workdir}/c")
    _staging_rows(spark, [_row(cid="1"), _row(cid="3", country="PHIL")]).write.parquet(staging.path)
    jobs.load_countries(spark, staging, target, AS_OF)
    assert not os.path.exists(f"{workdir}/audit")
    jobs.load_countries(spark, staging, parquet_table(f"{workdir}/c2"), AS_OF, audit_path=f"{workdir}/audit")
    lines = sorted(r["value"] for r in spark.read.text(f"{workdir}/audit").collect())
    assert len(lines) == 2 and all(x.startswith("Updated Customer : Customer{customerName='Ana'") for x in lines)
    assert any("country='PHIL'" in x for x in lines)


def test_text_reader_refuses_files_it_would_skip(spark, workdir):
    for name in ("a.txt", "_b.txt"):
        with open(f"{workdir}/{name}", "w") as f:
            f.write(CLEAN[1] + "\n")
    with pytest.raises(ValueError, match="_b.txt"):
        read_feed_text(spark, workdir)
    assert read_feed_text(spark, f"{workdir}/a.txt").count() == 1


def test_failed_load_leaves_staging_empty_under_either_committer(spark, workdir):
    bad = _lines(spark, CLEAN * 40 + ["|D|Ana|27"]).repartition(8)
    for version in ("1", "2"):
        staging = parquet_table(f"{workdir}/staging{version}")
        with pytest.raises(jobs.MalformedFeedError):
            spark.conf.set("mapreduce.fileoutputcommitter.algorithm.version", version)
            jobs.load_staging(bad, staging, on_malformed="fail")
        spark.conf.unset("mapreduce.fileoutputcommitter.algorithm.version")
        assert read_staging(spark, staging).count() == 0


def test_database_address_hides_passwords():
    shown = repr(jdbc_table("jdbc:mysql://etl:hidden1@db/clinic?password=hidden2&x=1"))
    assert "hidden" not in shown and "x=1" in shown
