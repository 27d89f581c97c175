"""Positional parsing of headerless weather/fire observation CSV lines.

A record has 13 comma-separated fields, read by position:

====  =======  ======  ==================================
 idx  name     type    rule
====  =======  ======  ==================================
 0    x        int     integer (optional minus, digits)
 1    y        int     integer
 2    month    string  one of jan..dec, exact lower case
 3    day      string  one of mon..sun, exact lower case
 4    ffmc     double  plain decimal
 5    dmc      double  plain decimal
 6    dc       double  plain decimal
 7    isi      double  plain decimal
 8    temp     double  plain decimal
 9    rh       int     integer
 10   wind     double  plain decimal
 11   rain     double  plain decimal
 12   area     double  plain decimal
====  =======  ======  ==================================

A plain decimal is an optional minus, digits, then optionally a point and
digits.  Fields after the 13th are ignored.  One trailing carriage return is
dropped first.  Anything else (a header, a blank or short line, ``NA``, a
decimal comma that breaks a field) makes the line invalid; invalid lines go
to a quarantine with the name of the first failing check instead of failing
the job.

Parsing and validation are the generic positional ones of
``tessera.sources.delimited`` with the schema below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.sources import delimited
from tessera.sources.delimited import DEC_RE, INT_RE, one_of

# Month and weekday spellings of the observation files, in calendar order.
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")
WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")

# (name, pattern, Spark type) of the 13 positional fields.
FIELDS = (
    ("x", INT_RE, "int"),
    ("y", INT_RE, "int"),
    ("month", one_of(MONTHS), "string"),
    ("day", one_of(WEEKDAYS), "string"),
    ("ffmc", DEC_RE, "double"),
    ("dmc", DEC_RE, "double"),
    ("dc", DEC_RE, "double"),
    ("isi", DEC_RE, "double"),
    ("temp", DEC_RE, "double"),
    ("rh", INT_RE, "int"),
    ("wind", DEC_RE, "double"),
    ("rain", DEC_RE, "double"),
    ("area", DEC_RE, "double"),
)
MEASURES = ("ffmc", "dmc", "dc", "isi", "temp", "rh", "wind", "rain", "area")


def with_validation(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``_t`` (line without CR), ``_f`` (fields) and ``valid`` columns."""
    return delimited.with_validation(lines, FIELDS, ",", line)


def parse_observations(lines: DataFrame, keep: tuple[str, ...] = ("path", "byte_offset"), line: str = "line") -> DataFrame:
    """Valid lines as typed observations: ``keep`` columns, then the 13 fields."""
    return delimited.parse_delimited(lines, FIELDS, keep, ",", line)


def quarantine(lines: DataFrame, keep: tuple[str, ...] = ("path", "byte_offset"), line: str = "line") -> DataFrame:
    """Invalid lines, raw, with the first failing check as ``reason``."""
    return delimited.quarantine_delimited(lines, FIELDS, keep, ",", line)
