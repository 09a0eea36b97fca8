"""The two load stages and the full load, with explicit storage locations.

Stage 1 (``load_staging``): feed lines -> typed detail records appended to
the staging table; malformed lines are quarantined or fail the load.
Stage 2 (``load_countries``): the whole staging table -> age and days since
consultation -> appended to the table of each routed country.

Both stages append and never deduplicate, so reruns compound: after n runs
staging holds n copies of each line's row and a country table n(n+1)/2; see
``resumable`` and ``merge`` for loads that do not.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carefeed.operators import constraints, delivery, ingest, persons, records, resends
from carefeed.schema import COMPAT, CORRECTED, DEFAULT_ROUTES, check_mode
from carefeed.sources import catalog
from carefeed.sources.storage import (
    Table,
    append,
    read_country_tables,
    read_staging,
    write_country_tables,
)
from carefeed.sources.tables import fresh_location, work_root


class MalformedFeedError(RuntimeError):
    """A fail-fast load met a malformed line; nothing was appended."""


@dataclass(frozen=True)
class StagingLoadReport:
    lines: int
    staged: int
    skipped: int
    rejected: int


def resolve_as_of(as_of=None) -> dt.date:
    """The as-of date of one job: given, or today read once for every row."""
    if as_of is None:
        return dt.date.today()
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    return as_of


def _counting(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, *_outcome_counts(df)), obs


def _outcome_counts(df: DataFrame) -> list:
    o = F.col("outcome")
    return [
        F.count(F.lit(1)).alias("lines"),
        F.count_if(o == ingest.OK).alias("staged"),
        F.count_if(o == ingest.SKIP).alias("skipped"),
        F.count_if(ingest.is_rejected(o)).alias("rejected"),
    ]


def _report(obs: Observation, classified: DataFrame, staging: Table) -> StagingLoadReport:
    # Observed metrics ride along a Parquet write. A JDBC write runs through
    # the RDD API, which does not report them, so count in one aggregate.
    m = obs.get if staging.format == "parquet" else classified.agg(*_outcome_counts(classified)).first().asDict()
    return StagingLoadReport(int(m["lines"]), int(m["staged"]), int(m["skipped"]), int(m["rejected"]))


def load_staging(
    lines: DataFrame,
    staging: Table,
    quarantine: Table | None = None,
    mode: str = COMPAT,
    on_malformed: str = "skip",
    keep: Sequence[str] = (),
) -> StagingLoadReport:
    """Append the typed detail records of ``lines`` to ``staging``.

    ``lines`` needs a ``value`` column (plus ``line_id`` and ``feed_file``
    when quarantining). ``keep`` names extra input columns stored with the
    ten staging columns. ``skip``: malformed lines go to ``quarantine`` with
    ``reject_reason`` and the good lines load. ``fail``: one malformed line
    fails the load before anything is appended. Counts of the lines read,
    staged, skipped and rejected are observed during the write, with no
    extra pass.
    """
    check_mode(mode)
    columns = [*keep, *records.STAGING_COLUMNS]
    plain = ingest.classify_lines(lines, mode)
    classified, obs = _counting(plain, "staging_load")
    o = F.col("outcome")
    if on_malformed == "fail":
        # Checked before the write: neither databases nor all output committers can take rows back.
        first = ingest.feed_rejects(lines, mode, keep=()).first()
        if first is not None:
            raise MalformedFeedError(f"malformed feed line: {first['reject_reason']}")
        append(classified.filter(o == ingest.OK).select(*columns), staging)
        return _report(obs, plain, staging)
    if on_malformed != "skip":
        raise ValueError("on_malformed must be 'skip' or 'fail'")
    append(classified.filter(o == ingest.OK).select(*columns), staging)
    report = _report(obs, plain, staging)
    if quarantine is not None and report.rejected:
        ids = tuple(c for c in ("line_id", "feed_file", "line_no") if c in lines.columns)
        append(ingest.feed_rejects(lines, mode, keep=(*ids, "value")), quarantine)
    return report


def load_with_log(
    classified: DataFrame, log: str, staging: Table, quarantine: Table, keep: Sequence[str] = ("line_id", "feed_file")
) -> DataFrame:
    """Load classified lines and keep a record of what became of each; returns that record.

    Every line is stored once in ``log``, a new folder, with its ``outcome`` and, where that is ``ok``, the staging
    columns. Staging (with the columns that ``keep`` names) and quarantine are then filled from there, so
    lines are parsed once however many are rejected.
    """
    accepted = F.col("outcome") == ingest.OK
    lines = [c for c in classified.columns if c not in ("outcome", *records.STAGING_COLUMNS)]
    typed = [F.when(accepted, F.col(c)).alias(c) for c in records.STAGING_COLUMNS]
    rows = classified.select(*lines, "outcome", *typed)
    rows.write.parquet(log)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(log)
    append(stored.filter(accepted).select(*keep, *records.STAGING_COLUMNS), staging)
    append(stored.filter(ingest.is_rejected(F.col("outcome"))).select(*lines, F.col("outcome").alias("reject_reason")), quarantine)
    return stored


def load_current_files(lines: DataFrame, files: DataFrame, log: str, staging: Table, quarantine: Table, replaced: Table) -> None:
    """Stage only the lines of files that no later file of their delivery replaces.

    ``replaced`` gets each other listed file with the ``current_file`` that stands in its place. What is loaded depends
    on the manifest alone, not on the order in which files arrive or are read.
    """
    location = fresh_location(files.sparkSession, "current-files")
    resends.current_files(files).write.parquet(location)
    known = files.sparkSession.read.schema("feed_file string, current_file string").parquet(location)
    current = F.col("feed_file") == F.col("current_file")
    append(known.filter(~current), replaced)
    loaded = lines.join(known.filter(current).select("feed_file"), "feed_file", "left_semi")
    load_with_log(ingest.classify_lines(loaded), log, staging, quarantine)


def load_clean(
    lines: DataFrame,
    files: DataFrame,
    tables: Mapping[str, str],
    location: str,
    log: str,
    staging: Table,
    quarantine: Table,
    held_back: Table,
    as_of=None,
    routes: Mapping[str, str] = DEFAULT_ROUTES,
) -> None:
    """From all delivered files to country tables that hold every person once at most.

    Files whose trailer names another number of records than they hold go to ``held_back``. Of each delivery the last
    other file is staged, with real consultation dates. A person's last line gives the row in the table
    of their country. The rows replace those of the catalog's country ``tables`` and are stored in ``location``,
    a new folder, with their ``line_id``. Reruns give the same rows.
    """
    spark = files.sparkSession
    declared = delivery.trailer_counts(lines, files).filter("status = 'mismatch'").drop("status")
    append(declared, held_back)
    held = spark.read.schema(declared.schema).parquet(held_back.path)
    chosen = resends.current_files(files, held).filter("feed_file = current_file").select("feed_file")
    loaded = lines.join(files.select("feed_file", "received_at").join(chosen, "feed_file", "left_semi"), "feed_file")
    stored = load_with_log(ingest.classify_lines(loaded, CORRECTED), log, staging, quarantine)
    staged = persons.with_person(stored.filter(F.col("outcome") == ingest.OK))
    arrival = F.struct("received_at", "feed_file", "line_no", "line_id")
    last = staged.groupBy(*persons.PERSON).agg(F.max_by(F.struct("line_id", *records.STAGING_COLUMNS), arrival).alias("last"))
    rows = records.enrich(last.select("last.*"), resolve_as_of(as_of), CORRECTED)
    catalog.replace_country_tables(records.routed(records.with_target_table(rows, routes)), tables, location)


def load_countries(
    spark: SparkSession,
    staging: Table,
    target: Table,
    as_of=None,
    mode: str = COMPAT,
    routes: Mapping[str, str] = DEFAULT_ROUTES,
    audit_path: str | None = None,
) -> None:
    """Read all of staging, enrich and route it, and append to the country tables.

    Unrouted rows stay only in staging. With ``audit_path`` the console
    audit line of every enriched row, routed or not, is written as text
    there (it holds personal data, so only when asked).
    """
    as_of = resolve_as_of(as_of)
    staged = read_staging(spark, staging)
    if audit_path is not None:
        enriched = records.enrich(records.conform_staging(staged), as_of, mode)
        records.audit_lines(enriched).write.mode("append").text(audit_path)
    write_country_tables(records.country_rows(staged, as_of, mode, routes), target, routes)


def load_countries_checked(
    spark: SparkSession,
    staging: Table,
    target: Table,
    rules: Sequence[constraints.ColumnRule],
    rejects: Table,
    existing: DataFrame | None = None,
    as_of=None,
    mode: str = COMPAT,
    routes: Mapping[str, str] = DEFAULT_ROUTES,
) -> DataFrame:
    """Stage 2 with the target's declared constraints checked first.

    Rows breaking a not-null or length rule, or repeating a unique key
    already in the target (``existing``, default: the target itself) or
    earlier in this load, go to ``rejects`` with ``reject_reason``; the rest
    are appended. The checked rows are checkpointed before either write, so
    the appends cannot change what the check saw. Returns them.
    """
    as_of = resolve_as_of(as_of)
    rows = records.country_rows(read_staging(spark, staging), as_of, mode, routes)
    if existing is None:
        existing = read_country_tables(spark, target, routes)
    work_root(spark)
    checked = constraints.split_rejects(rows, rules, existing).checkpoint(eager=True)
    accepted = checked.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    write_country_tables(accepted, target, routes)
    append(checked.filter(F.col("reject_reason").isNotNull()), rejects)
    return checked


def run_full_load(
    spark: SparkSession,
    lines: DataFrame,
    staging: Table,
    target: Table,
    quarantine: Table | None = None,
    as_of=None,
    mode: str = COMPAT,
    on_malformed: str = "skip",
    routes: Mapping[str, str] = DEFAULT_ROUTES,
) -> StagingLoadReport:
    """Stage 1 to completion, then stage 2 over all of staging.

    Stage 2 reads staging only after stage 1's write has committed, so it
    sees earlier loads and this one's rows; nothing is deduplicated.
    """
    as_of = resolve_as_of(as_of)
    report = load_staging(lines, staging, quarantine, mode, on_malformed)
    load_countries(spark, staging, target, as_of, mode, routes)
    return report


def table_counts(spark: SparkSession, staging: Table, target: Table, routes: Mapping[str, str] = DEFAULT_ROUTES) -> DataFrame:
    """Row count of staging and of each country table (0 when empty)."""
    names = spark.createDataFrame([(n,) for n in sorted(set(routes.values()))], "table_name string")
    per_table = read_country_tables(spark, target, routes).groupBy(F.col("target_table").alias("table_name")).agg(
        F.count(F.lit(1)).alias("rows_after")
    )
    countries = names.join(per_table, "table_name", "left").select(
        "table_name", F.coalesce("rows_after", F.lit(0)).alias("rows_after")
    )
    staged = read_staging(spark, staging).agg(F.count(F.lit(1)).alias("rows_after")).select(
        F.lit("customer_staging_ab").alias("table_name"), "rows_after"
    )
    return staged.unionByName(countries)

