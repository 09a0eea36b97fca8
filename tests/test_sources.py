"""Table readers and work folders."""

import pytest

from carefeed.operators import constraints
from carefeed.sources.tables import TableSet, fresh_location, work_root


def test_rules_collapse_copies(spark, small):
    rules = TableSet(spark, small).column_rules
    assert constraints.collect_rules(rules.union(rules)) == constraints.collect_rules(rules)


def test_declared_schemas_keep_ids_as_text(spark, small):
    t = TableSet(spark, small)
    assert dict(t.staging_records.dtypes)["customer_id"] == "string"
    assert dict(t.feed_files.dtypes)["received_at"] == "timestamp"
    with pytest.raises(Exception):
        t.read("no_such_table").count()


def test_work_folders_come_from_the_session(spark):
    root = work_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = fresh_location(spark, "x"), fresh_location(spark, "x")
    assert a != b and a.startswith(root)
