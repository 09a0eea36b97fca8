"""Line classification against an independent Python model of the parser,
on generated lines with odd pieces (whitespace of every kind, impossible
dates, missing and extra fields, trailing pipes, unknown tags)."""

import calendar
import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from carefeed.operators import ingest, records
from carefeed.schema import COMPAT, CORRECTED, STAGING_COLUMNS

WHITESPACE = " \t\n\x0b\f\r"


def split_like_java(text: str) -> list[str]:
    if text == "":
        return [""]
    parts = text.split("|")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def compact(text):
    if text is None or len(text) != 8 or any(c not in "0123456789" for c in text):
        return None
    y, m, d = int(text[:4]), int(text[4:6]), int(text[6:])
    if y == 0 or not 1 <= m <= 12 or not 1 <= d <= 31:
        return None
    return dt.date(y, m, min(d, calendar.monthrange(y, m)[1]))


def model(line: str, mode: str):
    f = split_like_java("".join(c for c in line if c not in WHITESPACE))
    if len(f) < 2:
        return "no_record_tag", None
    if f[1] != "D":
        return "skip", None
    if len(f) < 12:
        return "too_few_fields", None
    open_date = compact(f[4])
    if open_date is None:
        return "bad_open_date", None
    if mode == CORRECTED and f[5] != "" and compact(f[5]) is None:
        return "bad_last_consulted_date", None
    dob = compact(f[10])
    if dob is None:
        return "bad_dob", None
    lcd = None if f[5] == "" else (open_date if mode == COMPAT else compact(f[5]))
    return "ok", (f[2], f[3], open_date, lcd, f[6], f[7], f[8], f[9], dob, f[11] == "A")


# Made-up field values, including broken ones.
DATES = ["20200110", "20230230", "20240229", "19000101", "20231301", "20230100", "20230132", "2023011",
         "00000101", "2023-01-01", "15031990", "never", "N/A", "0", "", "2 0 2 0 0 1 1 0"]
TEXT = ["Ana", "Mary Ann", "A B", "x\ty", "v\x0bw", "\"q\"", "देव", "", "IND", "ind", "Usa", "PHIL", " AUS "]
TAGS = ["D", "D", "D", " D ", "d", "H", "T", "X", ""]
FLAGS = ["A", "a", "I", "", "1", " A"]

field = st.one_of(st.sampled_from(TEXT), st.text(alphabet="ab |\t01", max_size=4))
record = st.builds(
    lambda prefix, tag, name, cid, od, lcd, rest, dob, flag, extra, tail, cut: (
        prefix + "|".join([tag, name, cid, od, lcd, *rest, dob, flag, *extra])[: cut if cut else None] + tail
    ),
    st.sampled_from(["|", "|", " | ", "", "x|"]),
    st.sampled_from(TAGS),
    field,
    st.sampled_from(["007", "000000000", "", "1 2"]),
    st.sampled_from(DATES),
    st.sampled_from(DATES),
    st.lists(field, min_size=4, max_size=4),
    st.sampled_from(DATES),
    st.sampled_from(FLAGS),
    st.lists(field, max_size=2),
    st.sampled_from(["", "|", "||", "\r", " "]),
    st.sampled_from([0, 0, 0, 5, 30]),
)
lines_strategy = st.lists(st.one_of(record, st.sampled_from(["", "|||", "end of file", "|H|x", "|T|3"])), min_size=20, max_size=120)


def _check(spark, values, mode):
    df = spark.createDataFrame(list(enumerate(values)), "line_id long, value string")
    got = {r["line_id"]: r for r in ingest.classify_lines(df, mode).collect()}
    for i, line in enumerate(values):
        outcome, typed = model(line, mode)
        assert got[i]["outcome"] == outcome, (line, mode)
        if typed is not None:
            assert tuple(got[i][c] for c in STAGING_COLUMNS) == typed, (line, mode)
    staged = ingest.parse_lines(df, mode)
    routed = records.routed(records.with_target_table(staged)).count()
    unrouted = records.with_target_table(staged).filter("target_table IS NULL").count()
    assert routed + unrouted == staged.count() == sum(1 for v in values if model(v, mode)[0] == "ok")


@settings(max_examples=6, deadline=None)
@given(lines_strategy)
def test_compat_matches_model(spark, values):
    _check(spark, values, COMPAT)


@settings(max_examples=6, deadline=None)
@given(lines_strategy)
def test_corrected_matches_model(spark, values):
    _check(spark, values, CORRECTED)
