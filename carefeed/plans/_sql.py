"""Shared pieces of the DuckDB reference SQL the reports are tested against.

Each reference query is one self-contained statement over views named like
the input tables. DuckDB lists are 1-based, so feed field ``i`` is
``fields[i + 1]``.
"""

from __future__ import annotations

AS_OF = "DATE '2024-03-15'"


def duck_date(x: str) -> str:
    """Compact ``yyyyMMdd`` text to a date, days past month end clamped."""
    return (
        f"(CASE WHEN regexp_full_match(coalesce({x}, ''), "
        f"'[0-9]{{4}}(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])') AND left({x}, 4) <> '0000' "
        f"THEN coalesce(CAST(try_strptime({x}, '%Y%m%d') AS DATE), "
        f"CAST(last_day(try_strptime(left({x}, 6) || '01', '%Y%m%d')) AS DATE)) END)"
    )


def duck_age(d: str, a: str = AS_OF) -> str:
    return (
        f"CAST(((year({a}) - year({d})) * 10000 + (month({a}) - month({d})) * 100 "
        f"+ day({a}) - day({d})) // 10000 AS INT)"
    )


def duck_period_days(d: str, a: str = AS_OF) -> str:
    m = f"((year({a}) - year({d})) * 12 + month({a}) - month({d}))"
    k = f"(day({a}) - day({d}))"
    return (
        f"CAST(CASE WHEN {d} IS NULL THEN 0 "
        f"WHEN {m} > 0 AND {k} < 0 THEN {a} - CAST({d} + to_months(CAST({m} - 1 AS INT)) AS DATE) "
        f"WHEN {m} < 0 AND {k} > 0 THEN {k} - day(last_day({a})) "
        f"ELSE {k} END AS INT)"
    )


def duck_elapsed_days(d: str, a: str = AS_OF) -> str:
    return f"CAST(coalesce({a} - {d}, 0) AS INT)"


def duck_route(country: str) -> str:
    return (
        f"(CASE upper({country}) WHEN 'IND' THEN 'table_india_ab' WHEN 'AUS' THEN 'table_australia_ab' "
        f"WHEN 'USA' THEN 'table_usa_ab' END)"
    )


STAGING_COLS = (
    "customer_name, customer_id, open_date, last_consulted_date, vaccination_id, "
    "doctor_name, state, country, dob, is_active"
)
COUNTRY_COLS = STAGING_COLS + ", age, days_since_last_consulted"


def duck_split(source: str) -> str:
    """Every line with ``fields``, its text without whitespace split on pipes."""
    return f"""SELECT *, CASE WHEN stripped = '' THEN ['']
                     WHEN rtrim(stripped, '|') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(stripped, '|'), '|') END AS fields
      FROM (SELECT *, regexp_replace(value, '[\\s\\x0B]+', '', 'g') AS stripped FROM {source}) s0"""


def duck_classified(mode: str = "compat", source: str = "feed_lines") -> str:
    """CTE body: every line with ``outcome`` and the typed staging columns."""
    lcd_check = (
        "WHEN raw_lcd <> '' AND lcd_parsed IS NULL THEN 'bad_last_consulted_date' "
        if mode == "corrected"
        else ""
    )
    lcd = "CASE WHEN raw_lcd <> '' THEN open_date END" if mode == "compat" else "CASE WHEN raw_lcd <> '' THEN lcd_parsed END"
    return f"""
SELECT *, coalesce(reason, CASE WHEN tag = 'D' THEN 'ok' ELSE 'skip' END) AS outcome,
       fields[3] AS customer_name, fields[4] AS customer_id,
       {lcd} AS last_consulted_date,
       fields[7] AS vaccination_id, fields[8] AS doctor_name, fields[9] AS state, fields[10] AS country,
       coalesce(fields[12] = 'A', false) AS is_active
FROM (
  SELECT *, CASE WHEN n < 2 THEN 'no_record_tag' WHEN tag <> 'D' THEN NULL
                 WHEN n < 12 THEN 'too_few_fields' WHEN open_date IS NULL THEN 'bad_open_date'
                 {lcd_check}WHEN dob IS NULL THEN 'bad_dob' END AS reason
  FROM (
    SELECT *, len(fields) AS n, fields[2] AS tag, {duck_date('fields[5]')} AS open_date,
           {duck_date('fields[11]')} AS dob, fields[6] AS raw_lcd, {duck_date('fields[6]')} AS lcd_parsed
    FROM (
      {duck_split(source)}
    ) s1
  ) s2
) s3"""


def duck_conformed(source: str = "staging_records") -> str:
    return (
        "SELECT customer_name, customer_id, open_date, last_consulted_date, vaccination_id, doctor_name, "
        f"state, country, dob, coalesce(is_active, false) AS is_active FROM {source}"
    )


def duck_country_rows(mode: str = "compat", source: str = "staging_records") -> str:
    """CTE body: routed, enriched staging rows as the country load writes them."""
    days = duck_period_days("last_consulted_date") if mode == "compat" else duck_elapsed_days("last_consulted_date")
    return f"""
SELECT target_table, {STAGING_COLS}, {duck_age('dob')} AS age, {days} AS days_since_last_consulted
FROM (SELECT {duck_route('country')} AS target_table, * FROM ({duck_conformed(source)}) c0) c1
WHERE target_table IS NOT NULL"""
