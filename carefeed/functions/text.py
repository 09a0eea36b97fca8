"""Text-level column expressions of the feed parser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s: space, tab, LF, vertical tab, form feed and CR. A no-break space
# is not whitespace here and survives.
_WHITESPACE = r"\s+"


def strip_whitespace(c: Column) -> Column:
    """Delete every whitespace character, inside values too."""
    return F.regexp_replace(c, _WHITESPACE, "")


def without_trailing_pipes(c: Column) -> Column:
    return F.rtrim(c, F.lit("|"))


def split_fields(c: Column) -> Column:
    """Positional fields of a raw line: whitespace deleted, split on ``|``.

    No quoting or escaping; trailing empty fields are dropped. A line that
    is empty after whitespace removal gives one empty field and a line of
    pipes alone gives none, so the field count matches a Java
    ``String.split`` of the same text.
    """
    return split_stripped(strip_whitespace(c))


def split_stripped(stripped: Column) -> Column:
    """``split_fields`` of text whose whitespace is already removed."""
    trimmed = without_trailing_pipes(stripped)
    # Splitting empty text gives one empty field, as for an empty line; only
    # a line of pipes alone, empty once trailing pipes go, has no fields.
    only_pipes = (trimmed == "") & (stripped != "")
    return F.when(only_pipes, F.array().cast("array<string>")).otherwise(F.split(trimmed, r"\|"))


def field(fields: Column, pos: int) -> Column:
    """Field ``pos`` (0-based) of a split line, NULL when it does not exist."""
    return F.get(fields, pos)


def active_flag(c: Column) -> Column:
    """True only for exactly ``A``."""
    return F.coalesce(c == "A", F.lit(False))


def country_key(c: Column) -> Column:
    """Routing key of a stored country value; the stored value keeps its case."""
    return F.upper(c)


def route_for(country: Column, routes: dict[str, str]) -> Column:
    """Target table of ``country`` by its upper-cased code, NULL when unrouted."""
    pairs = [F.lit(x) for kv in routes.items() for x in kv]
    return F.try_element_at(F.create_map(*pairs), country_key(country))
