"""carefeed: load clinic customer record feeds with Spark.

A feed is a set of pipe-delimited text files. Detail records (tag ``D``) are
typed into ten staging columns and appended to a staging table; the staging
table is then enriched with each customer's age and days since last
consultation and fanned out into one table per routed country.

Sub-packages:

* ``functions``  -- column expressions (whitespace removal, field split,
  compact dates, calendar age and period days, routing key).
* ``operators``  -- DataFrame to DataFrame steps (parse, reject, conform,
  enrich, route, constraint checks, reports).
* ``sources``    -- table readers and writers (text feeds, Parquet, JDBC).
* ``plans``      -- the load jobs and the named reports built on them.
* ``streaming``  -- continuous ingest of arriving feed files.
"""

from carefeed.schema import COMPAT, CORRECTED

__all__ = ["COMPAT", "CORRECTED"]
