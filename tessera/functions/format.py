"""Number and report formatting for text results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_text(x: Column) -> Column:
    """The shortest decimal that reads back to ``x``, with a digit after the point.

    Spark's double-to-string cast already gives the shortest round-trip
    digits (``8.0``, ``9.4``, ``-2.5``).  Where it prints an exponent
    (``1.5E20``), the decimal point is moved in the text, so no digit is lost.
    """
    s = x.cast("string")
    part = lambda i: F.regexp_extract(s, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i)
    sign, exponent = part(1), part(4).try_cast("int")
    digits = F.concat(part(2), F.when(part(3) == "0", "").otherwise(part(3)))
    padded = F.rpad(digits, F.greatest(exponent + 1, F.length(digits)), "0")
    after = padded.substr(exponent + 2, F.length(padded))
    large = F.concat(padded.substr(F.lit(1), exponent + 1), F.lit("."), F.when(after == "", "0").otherwise(after))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    return F.when(s.contains("E"), F.concat(sign, F.when(exponent > 0, large).otherwise(small))).otherwise(s)


def labelled_report(*pairs: tuple[str, Column]) -> Column:
    """``label1value1, label2value2`` such as ``Max Wind: 8.0, Max Temp: 30.8``."""
    parts: list[Column] = []
    for i, (label, value) in enumerate(pairs):
        if i:
            parts.append(F.lit(", "))
        parts.extend([F.lit(label), decimal_text(value)])
    return F.concat(*parts)
