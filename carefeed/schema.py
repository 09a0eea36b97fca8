"""Schemas, table names and the built-in routes of the two-stage load."""

from __future__ import annotations

from pyspark.sql import types as T

COMPAT = "compat"
CORRECTED = "corrected"
MODES = (COMPAT, CORRECTED)

STAGING_TABLE = "customer_staging_ab"

# Built-in routes: upper-cased country code to the country table it loads.
DEFAULT_ROUTES = {
    "IND": "table_india_ab",
    "AUS": "table_australia_ab",
    "USA": "table_usa_ab",
}

# The walk-in customer id senders use when a customer has no real id.
PLACEHOLDER_ID = "000000000"

# Header labels of fields 2 to 11 of a feed file, in order.
HEADER_LABELS = (
    "Customer_Name",
    "Customer_Id",
    "Open_Date",
    "Last_Consulted_Date",
    "Vaccination_Id",
    "Dr_Name",
    "State",
    "Country",
    "DOB",
    "Is_Active",
)

STAGING_COLUMNS = (
    "customer_name",
    "customer_id",
    "open_date",
    "last_consulted_date",
    "vaccination_id",
    "doctor_name",
    "state",
    "country",
    "dob",
    "is_active",
)
DERIVED_COLUMNS = ("age", "days_since_last_consulted")
COUNTRY_COLUMNS = STAGING_COLUMNS + DERIVED_COLUMNS
STRING_COLUMNS = (
    "customer_name",
    "customer_id",
    "vaccination_id",
    "doctor_name",
    "state",
    "country",
)
DATE_COLUMNS = ("open_date", "last_consulted_date", "dob")

_TYPES = {
    "customer_name": T.StringType(),
    "customer_id": T.StringType(),
    "open_date": T.DateType(),
    "last_consulted_date": T.DateType(),
    "vaccination_id": T.StringType(),
    "doctor_name": T.StringType(),
    "state": T.StringType(),
    "country": T.StringType(),
    "dob": T.DateType(),
    "is_active": T.BooleanType(),
    "age": T.IntegerType(),
    "days_since_last_consulted": T.IntegerType(),
    "target_table": T.StringType(),
    "line_id": T.LongType(),
    "feed_file": T.StringType(),
    "reject_reason": T.StringType(),
}


def struct_of(*names: str) -> T.StructType:
    """A nullable struct of the named columns with their declared types."""
    return T.StructType([T.StructField(n, _TYPES[n], True) for n in names])


STAGING_SCHEMA = struct_of(*STAGING_COLUMNS)
COUNTRY_SCHEMA = struct_of(*COUNTRY_COLUMNS)
ROUTED_SCHEMA = struct_of("target_table", *COUNTRY_COLUMNS)

FEED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("feed_file", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

FEED_FILE_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", T.StringType(), True),
        T.StructField("site_code", T.StringType(), True),
        T.StructField("feed_date", T.DateType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("resend_of", T.StringType(), True),
    ]
)

FEED_TEXT_SCHEMA = T.StructType([T.StructField("feed_file", T.StringType(), True), T.StructField("body", T.StringType(), True)])

COUNTRY_RECORD_SCHEMA = ROUTED_SCHEMA

ROUTE_CODE_SCHEMA = T.StructType(
    [
        T.StructField("country_code", T.StringType(), True),
        T.StructField("target_table", T.StringType(), True),
        T.StructField("enabled", T.BooleanType(), True),
    ]
)

COLUMN_RULE_SCHEMA = T.StructType(
    [
        T.StructField("target_table", T.StringType(), True),
        T.StructField("column_name", T.StringType(), True),
        T.StructField("not_null", T.BooleanType(), True),
        T.StructField("max_length", T.IntegerType(), True),
        T.StructField("in_unique_key", T.BooleanType(), True),
    ]
)

TABLE_SCHEMAS = {
    "feed_lines": FEED_LINE_SCHEMA,
    "feed_files": FEED_FILE_SCHEMA,
    "feed_texts": FEED_TEXT_SCHEMA,
    "staging_records": STAGING_SCHEMA,
    "country_records": COUNTRY_RECORD_SCHEMA,
    "route_codes": ROUTE_CODE_SCHEMA,
    "column_rules": COLUMN_RULE_SCHEMA,
}


def check_mode(mode: str) -> str:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    return mode
