"""Who a record is about, and who has not been in contact for long."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carefeed.schema import PLACEHOLDER_ID

#: A customer id is a person, except where many share it: there, each name and birth date is one.
PERSON = ("customer_id", "_name", "_dob")


def with_person(records: DataFrame) -> DataFrame:
    """Adds the ``PERSON`` columns; persons are the same if these are, null being equal to null."""
    shared = F.col("customer_id").isin("", PLACEHOLDER_ID)
    return records.withColumns({"_name": F.when(shared, F.col("customer_name")), "_dob": F.when(shared, F.col("dob"))})


def expired_persons(records: DataFrame, as_of: dt.date, years: int) -> DataFrame:
    """Persons whose ``last_contact`` in any of the records lies more than ``years`` before ``as_of``.

    Opening an account and a consultation are contacts; dates after ``as_of`` are errors and none. A person
    without any contact date is not expired.
    """
    dates = [F.when(F.col(c) <= F.lit(as_of), F.col(c)) for c in ("open_date", "last_consulted_date")]
    latest = with_person(records).groupBy(*PERSON).agg(F.max(F.greatest(*dates)).alias("last_contact"))
    return latest.filter(F.col("last_contact") < F.add_months(F.lit(as_of), -12 * years))
