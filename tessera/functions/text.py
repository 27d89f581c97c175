"""Column expressions for line text: carriage returns, tokens and cleaned words.

All of these are built-in Spark expressions, so they run inside whole-stage
codegen and never send rows to Python.

Tokenizing follows the rules of Java's ``String.split(" ")``, so counts agree
with word counts produced by line-oriented Java jobs:

* a line is split at every single space (U+0020); leading and inner empty
  pieces are kept, empty pieces at the end are dropped;
* an empty line gives one empty token, a line of spaces only gives none;
* tabs and every other character stay inside tokens.

Cleaning deletes every character that is not an ASCII letter or digit and
keeps case, so ``D-o`` and ``"Do`` both become ``Do``; tokens that clean to
the empty string are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a cleaned word may keep: ASCII letters and digits.
NOT_WORD_CHAR = "[^A-Za-z0-9]"
# The same class with the space kept, for cleaning a whole line at once.
NOT_WORD_CHAR_OR_SPACE = "[^A-Za-z0-9 ]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_cr(line: Column | str) -> Column:
    """The line without one trailing carriage return (CRLF files)."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def raw_tokens(line: Column | str) -> Column:
    """Array of raw tokens of an already CR-stripped line (see module doc)."""
    text = _col(line)
    trimmed = F.rtrim(text)
    return F.when((text != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ")
    )


def clean_token(token: Column | str) -> Column:
    """Delete every character that is not an ASCII letter or digit."""
    return F.regexp_replace(_col(token), NOT_WORD_CHAR, "")


def clean_line(line: Column | str) -> Column:
    """The line with every non-word character but the space deleted.

    Splitting this at spaces and dropping empty pieces gives exactly the
    cleaned words of the line's tokens, with one regex pass per line instead
    of one per token.  A carriage return is not a word character, so the line
    needs no CR stripping first.
    """
    return F.regexp_replace(_col(line), NOT_WORD_CHAR_OR_SPACE, "")


def cleaned_words(line: Column | str) -> Column:
    """Array of the cleaned, non-empty words of a line, in order."""
    return F.filter(F.split(clean_line(line), " "), lambda w: w != F.lit(""))


def count_term_in_line(line: Column | str, term: str) -> Column:
    """Number of cleaned words of the line equal to ``term`` (case-sensitive)."""
    return F.size(F.filter(F.split(clean_line(line), " "), lambda w: w == F.lit(term)))


def line_has_term(line: Column | str, term: str) -> Column:
    """Cheap line-level test equivalent to ``count_term_in_line(...) > 0``.

    ``term`` must itself be a cleaned word; a term holding other characters
    can never match.
    """
    padded = F.concat(F.lit(" "), clean_line(line), F.lit(" "))
    return F.instr(padded, f" {term} ") > 0
