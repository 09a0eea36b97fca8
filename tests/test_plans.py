"""Physical plan shape: no Python in the hot path, no needless shuffle,
filters and column pruning reaching the Parquet scan."""

import contextlib
import io

from carefeed.operators import ingest, records, reports
from carefeed.sources.tables import TableSet
from carefeed.streaming import arrivals

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def _tables(spark, small):
    return TableSet(spark, small)


def test_parse_is_one_narrow_stage(spark, small):
    text = plan(ingest.parse_lines(_tables(spark, small).feed_lines))
    assert "Exchange" not in text
    assert not any(n in text for n in PYTHON_NODES)
    assert "* Filter" in text and "* ColumnarToRow" in text  # "*": inside whole-stage codegen
    assert "ReadSchema: struct<line_id:bigint,value:string>" in text


def test_split_is_evaluated_once(spark, small):
    text = plan(ingest.parse_lines(_tables(spark, small).feed_lines))
    assert text.count("regexp_replace(value") == 1


def test_country_load_has_no_shuffle(spark, small):
    rows = records.country_rows(_tables(spark, small).staging_records, "2024-03-15")
    text = plan(rows)
    assert "Exchange" not in text
    assert not any(n in text for n in PYTHON_NODES)


def test_distinct_customers_combine_before_shuffle(spark, small):
    rows = records.country_rows(TableSet(spark, small).staging_records, "2024-03-15")
    text = plan(reports.customer_counts(rows))
    assert "partial_count" in text
    assert text.index("partial_count") > text.index("Exchange")  # listed bottom-up after the shuffle


def test_batch_lines_are_found_by_a_join_with_the_manifest(spark, small):
    tables = _tables(spark, small)
    lines, batch = tables.feed_lines, tables.feed_files.orderBy("feed_file").limit(2)
    found = arrivals.table_lines(lines)(batch)
    assert "LeftSemi" in plan(found)
    names = [r["feed_file"] for r in batch.collect()]
    assert found.count() == lines.filter(lines["feed_file"].isin(names)).count() > 0


def test_detail_filter_reads_two_columns(spark, small):
    text = plan(ingest.detail_lines(_tables(spark, small).feed_lines))
    assert "ReadSchema: struct<line_id:bigint,value:string>" in text
