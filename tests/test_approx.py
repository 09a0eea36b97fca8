"""Approximate reports within their stated error bounds, against exact counts."""

from pyspark.sql import functions as F

from carefeed.operators import ingest, records
from carefeed.plans import countries
from carefeed.sources.tables import TableSet


def test_distinct_customers_within_five_percent(spark, small):
    t = TableSet(spark, small)
    rows = records.country_rows(t.staging_records, "2024-03-15")
    exact = {r[0]: r[1] for r in rows.groupBy("target_table").agg(F.countDistinct("customer_id")).collect()}
    staged = ingest.parse_lines(t.feed_lines, keep=("feed_file",)).join(t.feed_files, "feed_file")
    exact_sites = {r[0]: r[1] for r in staged.groupBy("site_code").agg(F.countDistinct("customer_id")).collect()}
    rows_sites = {r[0]: r[1] for r in staged.groupBy("site_code").count().collect()}
    got = countries.approx_distinct_customers(spark, small).collect()
    assert {r["group_name"] for r in got if r["scope"] == "table"} == set(exact)
    assert {r["group_name"] for r in got if r["scope"] == "site"} == set(exact_sites)
    for r in got:
        truth = exact[r["group_name"]] if r["scope"] == "table" else exact_sites[r["group_name"]]
        assert abs(r["approx_customers"] - truth) <= 0.05 * truth
        if r["scope"] == "site":
            assert r["rows"] == rows_sites[r["group_name"]]


def test_age_quantiles_within_rank_bound(spark, small):
    rows = records.country_rows(TableSet(spark, small).staging_records, "2024-03-15")
    by_table = {}
    for r in rows.select("target_table", "age").collect():
        by_table.setdefault(r["target_table"], []).append(r["age"])
    for q in countries.age_quantiles_by_country(spark, small).collect():
        values = sorted(by_table[q["target_table"]])
        n = len(values)
        assert q["rows"] == n
        for p, got in ((0.5, q["p50_age"]), (0.9, q["p90_age"])):
            exact = next(v for v in values if sum(1 for x in values if x <= v) >= p * n)
            rank = sum(1 for x in values if x <= exact)
            assert got in values
            assert sum(1 for x in values if x < got) <= rank + 0.01 * n
            assert sum(1 for x in values if x <= got) >= rank - 0.01 * n
