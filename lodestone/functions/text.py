"""String functions: tokenising, splitting, replacing, repeating, keys and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(line: Column) -> Column:
    """Tokens of a line split on the single space character.

    Matches a Java ``String.split(" ")``: an empty line gives one empty token, a
    line of only spaces gives none, any other line drops trailing spaces and then
    splits on every space, so leading and inner double spaces give empty tokens.
    Tabs, case, punctuation and Unicode are kept.
    """
    trimmed = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def split_part(text: Column, sep: str, index: int) -> Column:
    """The zero-based ``index``-th piece of a split on the literal ``sep``; null if absent."""
    return F.get(F.split(text, regex_literal(sep), -1), index)


def regex_literal(sep: str) -> str:
    """A regular expression matching ``sep`` literally (tab written as ``\\t``)."""
    if sep == "\t":
        return "\\t"
    return "".join("\\" + c if c in r"\^$.|?*+()[]{}" else c for c in sep)


def replace_char(text: Column, old: str = "e", new: str = "E") -> Column:
    """Every ``old`` character made ``new``; null stays null."""
    return F.translate(text, old, new)


def duplicate(text: Column, times: int = 2) -> Column:
    """The text written ``times`` times; null stays null."""
    return F.repeat(text, times)


def prefixed(prefix: str, value: Column) -> Column:
    """A key or value built from a prefix and a value's text, such as ``row42``."""
    return F.concat(F.lit(prefix), value.cast("string"))


def basic_iso_date(date: Column) -> Column:
    """A date as ``yyyyMMdd``."""
    return F.date_format(date, "yyyyMMdd")


def hypotenuse(a: Column, b: Column) -> Column:
    """Square root of a squared plus b squared, in doubles."""
    a, b = a.cast("double"), b.cast("double")
    return F.sqrt(a * a + b * b)


def strict_int(text: Column) -> Column:
    """An optionally signed run of ASCII digits (spaces around allowed) as an int.

    Decimals, words and values beyond the int range are null, never an error.
    """
    return F.when(text.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(text).try_cast("int"))
