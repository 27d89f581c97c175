"""Positional parsing of headerless delimited text lines.

A schema is a sequence of ``(name, pattern, type)`` fields read by
position: field ``i`` of the line split at ``sep`` must match ``pattern``
(a Java regular expression, anchored here) and is cast to ``type``.  Fields
after the last one named are ignored.  One trailing carriage return is
dropped first.  A line is valid when it has enough fields and every named
field matches and integers fit their type; validation is one anchored regular
expression per line, and only invalid lines evaluate the per-field checks
that name the reason.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import drop_cr

# Patterns for the common field kinds.
INT_RE = r"-?[0-9]+"
DEC_RE = r"-?[0-9]+(?:\.[0-9]+)?"

INTEGERS = ("int", "bigint")

Field = tuple[str, str, str]


def one_of(words: Sequence[str]) -> str:
    """Pattern matching exactly one of ``words``."""
    return "(?:" + "|".join(re.escape(w) for w in words) + ")"


def record_pattern(fields: Sequence[Field], sep: str = ",") -> str:
    """Whole-line pattern: the named fields, then anything after a further separator."""
    s = re.escape(sep)
    return r"(?s)\A" + s.join(p for _, p, _ in fields) + "(?:" + s + r".*)?\z"


def with_validation(lines: DataFrame, fields: Sequence[Field], sep: str = ",", line: str = "line") -> DataFrame:
    """Add ``_t`` (line without CR), ``_f`` (fields) and ``valid`` columns."""
    t = drop_cr(line)
    split = lines.select("*", t.alias("_t")).select("*", F.split("_t", re.escape(sep)).alias("_f"))
    valid = F.col("_t").rlike(record_pattern(fields, sep))
    for i, (_, _, typ) in enumerate(fields):
        if typ in INTEGERS:
            valid = valid & _fits(F.get("_f", F.lit(i)), typ)
    return split.select("*", valid.alias("valid"))


def _fits(value: Column, typ: str) -> Column:
    """False for integers too large for their type, which a cast would turn into null."""
    return value.try_cast(typ).isNotNull() if typ in INTEGERS else F.lit(True)


def _kind(name: str, typ: str) -> str:
    return {"int": "an integer", "bigint": "an integer", "double": "a plain decimal"}.get(typ, "a known " + name)


def reason(fields_col: Column, fields: Sequence[Field]) -> Column:
    """Name of the first failing check of an invalid line."""
    expr = F.when(F.size(fields_col) < len(fields), F.lit(f"fewer than {len(fields)} fields"))
    for i, (name, pattern, typ) in enumerate(fields):
        ok = fields_col.getItem(i).rlike(r"\A" + pattern + r"\z") & _fits(fields_col.getItem(i), typ)
        expr = expr.when(~ok, F.lit(f"field {i} ({name}) is not {_kind(name, typ)}"))
    return expr.otherwise(F.lit("invalid record"))


def typed_fields(fields_col: Column, fields: Sequence[Field]) -> list[Column]:
    """The named fields of a valid line, typed by position."""
    out = []
    for i, (name, _, typ) in enumerate(fields):
        v = fields_col.getItem(i)
        out.append((v if typ == "string" else v.try_cast(typ)).alias(name))
    return out


def parse_delimited(
    lines: DataFrame, fields: Sequence[Field], keep: Sequence[str] = (), sep: str = ",", line: str = "line"
) -> DataFrame:
    """Valid lines as typed rows: ``keep`` columns, then the named fields."""
    v = with_validation(lines, fields, sep, line)
    return v.where("valid").select(*keep, *typed_fields(F.col("_f"), fields))


def quarantine_delimited(
    lines: DataFrame, fields: Sequence[Field], keep: Sequence[str] = (), sep: str = ",", line: str = "line"
) -> DataFrame:
    """Invalid lines, raw, with the first failing check as ``reason``."""
    v = with_validation(lines, fields, sep, line)
    return v.where(~F.col("valid")).select(*keep, F.col(line), reason(F.col("_f"), fields).alias("reason"))
