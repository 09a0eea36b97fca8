"""Every report and job against its DuckDB reference query.

Each plan module pairs a query function ``name`` with a constant
``NAME_SQL``; both run over the same tables and must give the same multiset
of rows.
"""

import pytest

from compare import assert_same
from carefeed.plans import corrections, countries, delivery, feed, history, loads, staging

MODULES = (feed, loads, staging, countries, delivery, corrections, history)
PAIRS = sorted(
    (m.__name__.rsplit(".", 1)[1], n[: -len("_SQL")].lower())
    for m in MODULES
    for n in dir(m)
    if n.endswith("_SQL") and not n.startswith("_") and hasattr(m, n[: -len("_SQL")].lower())
)
BY_NAME = {m.__name__.rsplit(".", 1)[1]: m for m in MODULES}

# Queries defined over the conformed staging table: they must refuse a
# staging row without an open date or birth date, as the odd tables hold.
NEEDS_REQUIRED_DATES = {
    "load_countries", "load_countries_corrected", "load_countries_checked", "load_countries_jdbc",
    "country_fanout_parquet", "audit_trail", "full_load", "full_load_rerun", "incremental_country_load",
    "country_upsert", "staging_conform", "enrich", "enrich_corrected", "country_route",
    "route_with_route_table", "country_customer_counts", "age_band_distribution", "doctor_workload",
    "top_doctors_per_country", "vaccination_coverage", "consultation_recency_buckets", "state_summary",
    "open_year_cohorts",
}


def test_every_query_has_reference_sql():
    assert len(PAIRS) >= 58


@pytest.mark.parametrize("module,name", PAIRS)
def test_matches_reference_small(spark, small, module, name):
    m = BY_NAME[module]
    assert_same(getattr(m, name)(spark, small), small, getattr(m, name.upper() + "_SQL"))


@pytest.mark.parametrize("module,name", PAIRS)
def test_odd_tables(spark, odd, module, name):
    m = BY_NAME[module]
    if name in NEEDS_REQUIRED_DATES:
        with pytest.raises(Exception, match="staging row without open_date or dob"):
            getattr(m, name)(spark, odd).collect()
    else:
        assert_same(getattr(m, name)(spark, odd), odd, getattr(m, name.upper() + "_SQL"))
