"""Column expressions and line classification on hand-made lines."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import model
from carefeed.functions import age_years, compact_date, elapsed_days, period_days
from carefeed.operators import ingest, records
from carefeed.schema import COMPAT, CORRECTED

# Edge-case feed lines, each with its expected outcome and compat values.
# The names, ids and dates are made up for the test.
CASES = [
    {"case": "plain", "line": "|D|Ana|007|20200110|20240220|FLU|Kim|KA|IND|19900315|A", "outcome": "ok", "expect": {"customer_id": "007", "last_consulted_date": "2020-01-10", "age": 34, "days_since_last_consulted": 5, "is_active": True, "target_table": "table_india_ab"}},
    {"case": "birthday_tomorrow", "line": "|D|Ana|2|20200120|20240220|FLU|Kim|NY|USA|19900316|A", "outcome": "ok", "expect": {"age": 33, "days_since_last_consulted": 24, "target_table": "table_usa_ab"}},
    {"case": "inner_whitespace", "line": " | D |Mary Ann|3|2020 01 10|20240220|FLU|Dr\tKim|KA|I N D|19900315| A ", "outcome": "ok", "expect": {"customer_name": "MaryAnn", "doctor_name": "DrKim", "open_date": "2020-01-10", "country": "IND", "is_active": True}},
    {"case": "nbsp_kept_vtab_removed", "line": "|D|A\u00a0B\u000bC|4|20200110|20240220|FLU|Kim|KA|IND|19900315|A", "outcome": "ok", "expect": {"customer_name": "A\u00a0BC"}},
    {"case": "quotes_are_data", "line": "|D|\"Ana\"|5|20200110|20240220|FLU|Kim|KA|IND|19900315|A", "outcome": "ok", "expect": {"customer_name": "\"Ana\""}},
    {"case": "empty_strings", "line": "|D|||20200110|20240220|||||19900315|A", "outcome": "ok", "expect": {"customer_name": "", "customer_id": "", "country": "", "target_table": None}},
    {"case": "lowercase_country", "line": "|D|Ana|7|20200110|20240220|FLU|Kim|VIC|aus|19900315|A", "outcome": "ok", "expect": {"country": "aus", "target_table": "table_australia_ab"}},
    {"case": "unknown_country", "line": "|D|Ana|8|20200110|20240220|FLU|Kim|VIC|AU|19900315|A", "outcome": "ok", "expect": {"target_table": None}},
    {"case": "lowercase_flag", "line": "|D|Ana|9|20200110|20240220|FLU|Kim|KA|IND|19900315|a", "outcome": "ok", "expect": {"is_active": False, "target_table": "table_india_ab"}},
    {"case": "empty_last_consulted", "line": "|D|Ana|10|20200110||FLU|Kim|KA|IND|19900315|A", "outcome": "ok", "expect": {"last_consulted_date": None, "days_since_last_consulted": 0}},
    {"case": "junk_last_consulted", "line": "|D|Ana|11|20200110|never|FLU|Kim|KA|IND|19900315|A", "outcome": "ok", "expect": {"last_consulted_date": "2020-01-10"}},
    {"case": "month_end_clamp", "line": "|D|Ana|12|20230431|20240220|FLU|Kim|KA|IND|19800230|A", "outcome": "ok", "expect": {"open_date": "2023-04-30", "dob": "1980-02-29", "days_since_last_consulted": 15}},
    {"case": "prefix_and_extra_fields", "line": "x|D|Ana|13|20200110|20240220|FLU|Kim|KA|IND|19900315|A|y|z", "outcome": "ok", "expect": {"customer_name": "Ana", "is_active": True}},
    {"case": "empty_flag_then_extra", "line": "|D|Ana|14|20200110|20240220|FLU|Kim|KA|IND|19900315||y", "outcome": "ok", "expect": {"is_active": False}},
    {"case": "header", "line": "|H|anything", "outcome": "skip"},
    {"case": "trailer", "line": "|T|14", "outcome": "skip"},
    {"case": "lowercase_tag", "line": "|d|Ana|17|20200110|20240220|FLU|Kim|KA|IND|19900315|A", "outcome": "skip"},
    {"case": "no_leading_pipe", "line": "D|Ana|18|20200110|20240220|FLU|Kim|KA|IND|19900315|A", "outcome": "skip"},
    {"case": "blank", "line": "", "outcome": "no_record_tag"},
    {"case": "only_pipes", "line": "|||", "outcome": "no_record_tag"},
    {"case": "no_pipe", "line": "end of file", "outcome": "no_record_tag"},
    {"case": "short", "line": "|D|Ana|22", "outcome": "too_few_fields"},
    {"case": "empty_flag", "line": "|D|Ana|23|20200110|20240220|FLU|Kim|KA|IND|19900315|", "outcome": "too_few_fields"},
    {"case": "day_32", "line": "|D|Ana|24|20200132|20240220|FLU|Kim|KA|IND|19900315|A", "outcome": "bad_open_date"},
    {"case": "seven_digits", "line": "|D|Ana|25|2020011|20240220|FLU|Kim|KA|IND|19900315|A", "outcome": "bad_open_date"},
    {"case": "year_zero", "line": "|D|Ana|26|00000110|20240220|FLU|Kim|KA|IND|19900315|A", "outcome": "bad_open_date"},
    {"case": "day_first_dob", "line": "|D|Ana|27|20200110|20240220|FLU|Kim|KA|IND|15031990|A", "outcome": "bad_dob"},
]

AS_OF = dt.date(2024, 3, 15)


def _lines(spark):
    rows = [(i, c["line"]) for i, c in enumerate(CASES)]
    return spark.createDataFrame(rows, "line_id long, value string")


def _enriched(spark, mode):
    df = ingest.classify_lines(_lines(spark), mode)
    df = records.with_target_table(records.enrich(df, AS_OF, mode))
    return {r["line_id"]: r.asDict() for r in df.collect()}


@pytest.mark.parametrize("mode", [COMPAT, CORRECTED])
def test_edge_case_outcomes(spark, mode):
    got = _enriched(spark, mode)
    for i, case in enumerate(CASES):
        want = case["outcome"]
        if mode == CORRECTED and case["case"] == "junk_last_consulted":
            want = "bad_last_consulted_date"
        assert got[i]["outcome"] == want, case["case"]


def test_edge_case_values_compat(spark):
    got = _enriched(spark, COMPAT)
    for i, case in enumerate(CASES):
        for col, want in case.get("expect", {}).items():
            value = got[i][col]
            if isinstance(value, dt.date):
                value = value.isoformat()
            assert value == want, (case["case"], col, value, want)


def test_corrected_mode_parses_field_five(spark):
    got = _enriched(spark, CORRECTED)
    plain = got[0]
    assert plain["last_consulted_date"] == dt.date(2024, 2, 20)
    assert plain["days_since_last_consulted"] == 24


# Made up for the test: three routed countries in mixed case, and two that stay in staging.
FEED = [
    "|H|Customer_Name|Customer_Id|Open_Date|Last_Consulted_Date|Vaccination_Id|Dr_Name|State|Country|DOB|Is_Active",
    "|D|Leela Rao|700000001|20190401|20240101|FLU|Iyer|KA|ind|19900315|A",
    "|D|Tom Webb|700000002|20230228||HEPB|Shaw|NSW|AUS|20010316|I",
    "|D|Rosa Diaz|700000003|20240314|20240314|MMR|Lee|TX|Usa|20240101|A",
    "|D|Bo Lind|700000004|20200110|20200111|FLU|Kim|ON|CAN|19800101|A",
    "|D|Ida Berg|000000000|20200110|20200111|FLU|Kim|AB|SWE|19800101|A",
]


@pytest.mark.parametrize(
    "mode,india", [(COMPAT, (dt.date(2019, 4, 1), 34, 14)), (CORRECTED, (dt.date(2024, 1, 1), 34, 74))]
)
def test_feed_to_countries(spark, mode, india):
    lines = spark.createDataFrame(list(enumerate(FEED)), "line_id long, value string")
    staged = ingest.parse_lines(lines, mode)
    assert staged.count() == 5
    rows = records.country_rows(staged, AS_OF, mode).collect()
    assert {r["target_table"]: (r["last_consulted_date"], r["age"], r["days_since_last_consulted"]) for r in rows} == {
        "table_india_ab": india,
        "table_australia_ab": (None, 22, 0),
        "table_usa_ab": (dt.date(2024, 3, 14), 0, 1),
    }


DATE_CASES = [
    (dt.date(2024, 3, 15), dt.date(2024, 3, 15), 0, 0, 0),
    (dt.date(2023, 3, 15), dt.date(2024, 3, 15), 1, 0, 366),
    (dt.date(2000, 2, 29), dt.date(2023, 2, 28), 22, 30, 8400),
    (dt.date(2000, 2, 29), dt.date(2023, 3, 1), 23, 1, 8401),
    (dt.date(2024, 1, 31), dt.date(2024, 3, 1), 0, 1, 30),
    (dt.date(2024, 3, 20), dt.date(2024, 3, 15), 0, -5, -5),
    (dt.date(2025, 6, 10), dt.date(2024, 3, 15), -1, -26, -452),
]


def test_date_arithmetic_table(spark):
    df = spark.createDataFrame([(d, a) for d, a, *_ in DATE_CASES], "d date, a date")
    out = df.select(
        age_years(F.col("d"), F.col("a")).alias("years"),
        period_days(F.col("d"), F.col("a")).alias("compat"),
        elapsed_days(F.col("d"), F.col("a")).alias("corrected"),
    ).collect()
    assert [tuple(r) for r in out] == [tuple(c[2:]) for c in DATE_CASES]


dates = st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31))


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(dates, dates), min_size=50, max_size=300))
def test_calendar_rules_match_model(spark, pairs):
    df = spark.createDataFrame(pairs, "d date, a date")
    out = df.select(
        "d", "a", age_years(F.col("d"), F.col("a")).alias("y"), period_days(F.col("d"), F.col("a")).alias("k")
    ).collect()
    for r in out:
        assert r["y"] == model.age(r["d"], r["a"]), (r["d"], r["a"])
        assert r["k"] == model.period_days(r["d"], r["a"]), (r["d"], r["a"])


def test_calendar_rules_dense_grid(spark):
    start = dt.date(1999, 12, 1)
    ds = [start + dt.timedelta(days=i) for i in range(0, 520)]
    anchors = [dt.date(2000, 2, 29), dt.date(2000, 3, 31), dt.date(2001, 2, 28), dt.date(2000, 12, 31)]
    pairs = [(d, a) for d in ds for a in anchors] + [(a, d) for d in ds for a in anchors]
    df = spark.createDataFrame(pairs, "d date, a date")
    out = df.select(
        "d", "a", age_years(F.col("d"), F.col("a")).alias("y"), period_days(F.col("d"), F.col("a")).alias("k")
    ).collect()
    bad = [(r["d"], r["a"]) for r in out if (r["y"], r["k"]) != (model.age(r["d"], r["a"]), model.period_days(r["d"], r["a"]))]
    assert not bad, bad[:5]


@pytest.mark.parametrize(
    "text,want",
    [
        ("20230230", dt.date(2023, 2, 28)),
        ("20240230", dt.date(2024, 2, 29)),
        ("20231131", dt.date(2023, 11, 30)),
        ("20231301", None),
        ("20230100", None),
        ("00000101", None),
        ("2023-01-01", None),
        ("2023011", None),
        ("202301011", None),
        ("", None),
        (None, None),
        ("２０２３０１０１", None),
    ],
)
def test_compact_date(spark, text, want):
    got = spark.createDataFrame([(text,)], "s string").select(compact_date(F.col("s")).alias("d")).first()["d"]
    assert got == want


def test_split_fields_rows(spark):
    lines = spark.createDataFrame([(1, ""), (2, "|||"), (3, "|a||b||"), (4, " x | y ")], "line_id long, value string")
    got = sorted(tuple(r) for r in ingest.field_rows(lines).collect())
    assert got == [(1, 0, ""), (3, 0, ""), (3, 1, "a"), (3, 2, ""), (3, 3, "b"), (4, 0, "x"), (4, 1, "y")]


def test_audit_line_format(spark):
    row = [("Ana", None, dt.date(2020, 1, 10), None, "FLU", "Kim", "KA", "IND", dt.date(1990, 3, 15), None)]
    df = spark.createDataFrame(row, records.STAGING_SCHEMA)
    line = records.audit_lines(records.enrich(records.conform_staging(df), AS_OF)).first()["line"]
    assert line == (
        "Updated Customer : Customer{customerName='Ana', customerId='null', openDate=2020-01-10, "
        "lastConsultedDate=null, vaccinationId='FLU', doctorName='Kim', state='KA', country='IND', "
        "dateOfBirth=1990-03-15, isActive=false, age=34, daysSinceLastConsulted=0}"
    )



def test_compat_staged_lines_seen_from_corrected_mode(spark):
    from carefeed.plans.feed import compat_staged

    # Made-up lines: junk consultation date with a good and with a bad birth date.
    values = [
        "|D|Ana|1|20200110|N/A|FLU|Kim|KA|IND|19900315|A",
        "|D|Bo|2|20200110|N/A|FLU|Kim|KA|IND|29011968|A",
        "|D|Cy|3|20200110|20240220|FLU|Kim|KA|IND|19900315|A",
    ]
    lines = spark.createDataFrame(list(enumerate(values)), "line_id long, value string")
    via_corrected = {r["line_id"] for r in ingest.classify_lines(lines, CORRECTED).filter(compat_staged()).collect()}
    staged_compat = {r["line_id"] for r in ingest.parse_lines(lines, COMPAT).collect()}
    assert via_corrected == staged_compat == {0, 2}
