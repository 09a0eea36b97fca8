"""Histories, resends, declared column orders, repairs in place and numbered text files, on small rows."""

import bz2
import datetime as dt
import gzip
import os
import random

import pytest
from pyspark.sql import functions as F

from carefeed.operators import headers, history, ingest, records, resends
from carefeed.plans import jobs, merge
from carefeed.schema import DEFAULT_ROUTES, HEADER_LABELS, STAGING_COLUMNS, STAGING_SCHEMA
from carefeed.sources import catalog, storage

LINES = "feed_file string, line_no int, line_id long, value string"
FILES = "feed_file string, feed_date date, received_at timestamp, resend_of string"
DAY = dt.date(2023, 1, 30)


def _line(cid="1", name="Ana", country="IND", active="A", consulted=""):
    """A made-up detail line."""
    return f"|D|{name}|{cid}|20200101|{consulted}|MVD|Paul|TN|{country}|19870306|{active}"


def _files(spark, days):
    """One file for each business date; each arrives on the next day."""
    rows = [(f"f{i}", DAY + dt.timedelta(days=d), dt.datetime(2023, 2, 1) + dt.timedelta(days=d), None) for i, d in enumerate(days)]
    return spark.createDataFrame(rows, FILES)


@pytest.fixture(scope="module")
def visits(spark):
    """Ids over 90 days, one of which has a third of all lines, and what each line says."""
    draw = random.Random(5)
    days = sorted(draw.sample(range(90), 40))
    said = []
    for n in range(1500):
        cid = "000000000" if n % 3 == 0 else str(draw.randrange(60))
        said.append((draw.randrange(40), n, cid, draw.choice(["Ana", "Bo"]), draw.choice(["IND", "usa", "PHIL"]), draw.choice("AI")))
    lines = [(f"f{f}", n, n, _line(cid, name, country, active)) for f, n, cid, name, country, active in said]
    return spark.createDataFrame(lines, LINES), _files(spark, days), days, said


def _versions(days, said):
    """The same versions by a plain loop."""
    state = {}
    for f, n, cid, name, country, active in sorted(said):
        state[cid, days[f]] = (name, country, active == "A")
    found, open_ones = {}, {}
    for (cid, day), now in sorted(state.items()):
        date = DAY + dt.timedelta(days=day)
        if cid in open_ones and found[open_ones[cid]][1:] == now:
            continue
        if cid in open_ones:
            start = open_ones[cid]
            found[start] = (date - dt.timedelta(days=1), *found[start][1:])
        open_ones[cid] = (cid, date)
        found[cid, date] = (None, *now)
    return found


def test_versions_equal_a_plain_loop(visits):
    lines, files, days, said = visits
    rows = history.customer_versions(lines, files).collect()
    got = {(r.customer_id, r.valid_from): (r.valid_to, r.customer_name, r.country, r.is_active) for r in rows}
    assert len(got) == len(rows) and got == _versions(days, said)


def test_month_ends_equal_a_plain_loop(visits):
    lines, files, days, said = visits
    as_of = dt.date(2023, 4, 30)
    tables, before = {"IND": "table_india_ab", "usa": "table_usa_ab"}, {}
    want = set()
    for end in (dt.date(2023, 1, 31), dt.date(2023, 2, 28), dt.date(2023, 3, 31), as_of):
        now = {}
        for (cid, start), (until, _, country, active) in _versions(days, said).items():
            if start <= end and (until is None or until >= end) and country in tables:
                now[cid] = (tables[country], active)
        for table in tables.values():
            inside, earlier = ({c for c, (t, _) in x.items() if t == table} for x in (now, before))
            if inside or earlier:
                active = sum(now[c][1] for c in inside)
                want.add((end, table, len(inside), active, len(inside - earlier), len(earlier - inside)))
        before = now
    got = history.month_end_counts(history.customer_versions(lines, files), as_of).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_a_resent_file_replaces_its_whole_chain(spark, workdir):
    # b corrects a; c corrects a file that was never listed, as d does; e stands alone.
    listed = [("a", 1, None), ("b", 3, "a"), ("c", 2, "gone"), ("d", 2, "gone"), ("e", 1, None)]
    rows = [(f, DAY, dt.datetime(2023, 2, d), of) for f, d, of in listed]
    lines = [(f, 1, i, _line(cid=f)) for i, f in enumerate("abcdex")] + [("b", 2, 9, "|D|cut"), ("a", 2, 10, "|D|cut")]
    results = []
    for turn, order in enumerate((rows, rows[::-1])):
        staging, quarantine, replaced = (storage.parquet_table(f"{workdir}/{turn}/{n}") for n in ("staging", "bad", "replaced"))
        files = spark.createDataFrame(order, FILES)
        jobs.load_current_files(spark.createDataFrame(lines, LINES), files, f"{workdir}/{turn}/log", staging, quarantine, replaced)
        results.append([sorted(map(tuple, spark.read.parquet(t.path).collect()), key=str) for t in (staging, quarantine, replaced)])
    staged, bad, replaced = results[0]
    assert results[0] == results[1]
    assert [r[1] for r in staged] == ["b", "d", "e"]
    assert len(bad) == 1 and "too_few_fields" in bad[0]
    assert replaced == [("a", "b"), ("c", "d")]


def test_no_resends_at_all(spark):
    files = _files(spark, [1, 2])
    assert {tuple(r) for r in resends.current_files(files).collect()} == {("f0", "f0"), ("f1", "f1")}


def test_columns_follow_the_header_of_their_file(spark):
    order = [3, 0, 9, 1, 2, 4, 8, 5, 6, 7]
    values = ["Ana", "7", "20200101", "20210101", "MVD", "Paul", "TN", "IND", "19870306", "A"]

    def sent(fields, extra="Extra"):
        """Reordered columns with a further one between them."""
        moved = [fields[i] for i in order]
        return "|".join([*moved[:4], extra, *moved[4:]])

    lines = [
        ("plain", 1, 1, "|H|" + "|".join(HEADER_LABELS)),
        ("plain", 2, 2, "|D|" + "|".join(values)),
        ("moved", 2, 3, "|H|" + sent(HEADER_LABELS)),
        ("moved", 1, 4, "|D|" + sent(values)),
        ("moved", 3, 5, "|D|" + "|".join(sent(values).split("|")[:9])),
        ("twice", 1, 6, "|H|" + sent(HEADER_LABELS, "State")),
        ("twice", 2, 7, "|D|" + "|".join(values)),
        ("none", 1, 8, "|D|" + "|".join(values)),
        ("none", 2, 9, ""),
    ]
    rows = {r.line_id: r for r in headers.classify_by_header(spark.createDataFrame(lines, LINES)).collect()}
    assert len(rows) == len(lines)
    assert [rows[i].outcome for i in (1, 2, 3, 4, 5, 7, 8, 9)] == ["skip", "ok", "skip", "ok", "too_few_fields", "ok", "ok", "no_record_tag"]
    assert len({tuple(rows[i][c] for c in STAGING_COLUMNS) for i in (2, 4, 7, 8)}) == 1


def test_dates_are_repaired_in_the_table_they_are_read_from(spark, workdir):
    opened, dob = dt.date(2020, 1, 1), dt.date(1987, 3, 6)
    lines = spark.createDataFrame([("f", i, i, _line(cid, consulted=d)) for i, (cid, d) in enumerate(
        [("1", "20210505"), ("1", "20220606"), ("2", ""), ("3", "20210505"), ("4", "20210505")])], LINES)

    def row(cid, consulted, name="Ana"):
        return (name, cid, opened, consulted, "MVD", "Paul", "TN", "IND", dob, True)

    stored = [row("1", opened), row("1", opened), row("2", opened), row("3", dt.date(2020, 7, 7)), row("3", None), row("4", opened, None)]
    spark.createDataFrame(stored, STAGING_SCHEMA).write.parquet(f"{workdir}/old")
    catalog.create_table(spark, "staging_to_repair", f"{workdir}/old", STAGING_SCHEMA)
    status = merge.repair_consultation_dates(spark, "staging_to_repair", lines, f"{workdir}/one").groupBy("status").count().collect()
    assert dict(map(tuple, status)) == {"repaired": 2, "no_source": 2, "kept": 2}
    once = sorted(map(tuple, spark.table("staging_to_repair").collect()), key=str)
    assert len(once) == len(stored) and [r[3] for r in once if r[1] == "1"] == [dt.date(2022, 6, 6)] * 2
    merge.repair_consultation_dates(spark, "staging_to_repair", lines, f"{workdir}/two")
    assert sorted(map(tuple, spark.table("staging_to_repair").collect()), key=str) == once


def test_country_rows_need_a_table(spark, workdir):
    stored = spark.createDataFrame([("Ana", "1", DAY, None, "", "", "", "PHIL", DAY, True)], STAGING_SCHEMA)
    stored = stored.select("*", F.lit(1).alias("age"), F.lit(1).alias("days_since_last_consulted"), F.lit("table_x").alias("target_table"))
    with pytest.raises(Exception, match="no country table for table_x"):
        catalog.replace_country_tables(stored, {"table_usa_ab": "some_table_usa"}, f"{workdir}/new")
    assert not spark.catalog.tableExists("some_table_usa")


@pytest.mark.parametrize("piece", ["128m", "20000b"])
def test_lines_are_numbered_as_in_a_sequential_read(spark, workdir, piece):
    long = "".join(f"line {i}" + ("\r", "\n", "\r\n")[i % 3] for i in range(20000))
    texts = {
        "in/_late.txt": "﻿a\r\n\r\nb\rc\n\n",
        ".dot/x=1/50%+ä.txt": "a b\x0bc\x0cd",
        "in/empty.txt": "",
        "in/mark.txt.gz": "﻿",
        "in/one.txt.gz": "\n",
        "in/long.txt": long,
        "in/long.txt.bz2": long,
    }
    names = spark.createDataFrame([(n,) for n in texts], "n string").select("n", storage.visible_name(F.col("n"))).collect()
    for name, visible in names:
        path = f"{workdir}/{visible}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        pack = gzip.compress if name.endswith("gz") else bz2.compress if name.endswith("bz2") else bytes
        with open(path, "wb") as out:
            out.write(pack(texts[name].encode()))
    want = set()
    for name, text in texts.items():
        text = text.removeprefix("﻿").replace("\r\n", "\n").replace("\r", "\n")
        want |= {(name, i, line) for i, line in enumerate(text.removesuffix("\n").split("\n") if text else [], 1)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", piece)
    try:
        rows = storage.read_numbered_text(spark, workdir).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want


def test_the_log_has_staged_columns_for_staged_lines_only(spark, workdir):
    lines = spark.createDataFrame([("f", 1, 1, _line()), ("f", 2, 2, "|D|cut"), ("f", 3, 3, "|T|1")], LINES)
    staging, quarantine = storage.parquet_table(f"{workdir}/s"), storage.parquet_table(f"{workdir}/q")
    log = {r.line_id: r for r in jobs.load_with_log(ingest.classify_lines(lines), f"{workdir}/log", staging, quarantine).collect()}
    assert log[1].customer_name == "Ana" and log[2].customer_name is None and log[3].outcome == "skip"
    assert spark.read.parquet(staging.path).count() == 1
    assert [(r.line_no, r.reject_reason) for r in spark.read.parquet(quarantine.path).collect()] == [(2, "too_few_fields")]


def test_a_purge_keeps_persons_in_contact_and_finds_nothing_twice(spark, workdir):
    old, recent, dob = dt.date(2010, 1, 1), dt.date(2020, 1, 1), dt.date(1987, 3, 6)

    def row(cid, opened=old, consulted=None, name="Ana"):
        return (name, cid, opened, consulted, "MVD", "Paul", "TN", "IND", dob, True)

    # Made-up records: 1 is gone; 2 consulted later, as only the feed knows; 3 has a date in the future; the placeholder
    # is shared by someone gone and someone who is not.
    stored = [row("1"), row("1"), row("2"), row("3", dt.date(2090, 1, 1)), row("000000000"), row("000000000", recent, name="Bo"), row("4", recent)]
    staged = spark.createDataFrame(stored, STAGING_SCHEMA)
    staged.write.parquet(f"{workdir}/staging")
    catalog.create_table(spark, "staging_to_purge", f"{workdir}/staging", STAGING_SCHEMA)
    tables = {name: f"{name}_to_purge" for name in DEFAULT_ROUTES.values()}
    catalog.replace_country_tables(records.country_rows(staged, "2024-03-15"), tables, f"{workdir}/countries")
    lines = spark.createDataFrame([("f", 1, 1, _line("2", consulted="20220101"))], LINES)
    receipt = merge.purge_expired(spark, "staging_to_purge", tables, lines, f"{workdir}/one", "2024-03-15")
    assert {tuple(r) for r in receipt.collect()} == {("1", old, 2, 2), ("000000000", old, 1, 1)}
    left = sorted((r.customer_id, r.customer_name) for r in spark.table("staging_to_purge").collect())
    assert left == [("000000000", "Bo"), ("2", "Ana"), ("3", "Ana"), ("4", "Ana")]
    assert sorted((r.customer_id, r.customer_name) for r in catalog.read_country_tables(spark, tables).collect()) == left
    assert merge.purge_expired(spark, "staging_to_purge", tables, lines, f"{workdir}/two", "2024-03-15").isEmpty()
