"""Delimited lines dropped in a landing folder, as (path, line_no, line) rows.

Lines are split with built-in string functions, so the parsing runs inside
generated code on the executors. Plain datasets split on every separator with
no quote handling; quote-aware CSV follows RFC 4180 (a quoted field may hold
the separator, and ``""`` is one quote).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestone.functions.text import regex_literal, strict_int

PATIENT_COLUMNS = ["id", "first_name", "last_name", "gender", "dob", "language",
                   "icd9_short_desc", "icd9_proc_desc", "icd9_long_desc", "ssn"]
CONTACT_COLUMNS = ["id", "first_name", "last_name", "email", "gender", "ip_address"]
MAILING_COLUMNS = ["id", "first_name", "last_name", "email", "gender"]
STOCK_COLUMNS = ["uuid", "company"]
OCCUPATION_COLUMNS = ["code", "description", "total_emp", "salary", "attrs"]

_QUOTED_FIELD = r'"[^"]*"'


@dataclass(frozen=True)
class Dataset:
    """A landed dataset: its folder, file suffix, separator, quoting and columns."""

    name: str
    folder: str
    suffix: str | None
    sep: str
    quoted: bool
    columns: tuple[str, ...]
    has_header: bool = True

    @property
    def header(self) -> str | None:
        """The text of a header line; null for datasets whose files have none."""
        return self.sep.join(self.columns) if self.has_header else None

    def selects(self, path: Column) -> Column:
        cond = path.startswith(self.folder)
        if self.suffix:
            cond = cond & path.endswith(self.suffix)
        return cond


DATASETS = [
    Dataset("patients", "landing/patients/", None, ",", False, tuple(PATIENT_COLUMNS)),
    Dataset("contacts", "landing/contacts/", ".csv", ",", True, tuple(CONTACT_COLUMNS)),
    Dataset("contacts", "landing/contacts/", ".tsv", "\t", False, tuple(CONTACT_COLUMNS)),
    Dataset("mailing_list", "landing/mailing_list/", None, ",", False, tuple(MAILING_COLUMNS)),
    Dataset("stocks", "landing/stocks/", None, ",", False, tuple(STOCK_COLUMNS), has_header=False),
    Dataset("occupations", "landing/occupations/", None, "\t", False, tuple(OCCUPATION_COLUMNS)),
]


def under(lines: DataFrame, folder: str) -> DataFrame:
    """Lines of files under ``folder`` (a prefix filter pushed to the scan)."""
    return lines.where(F.col("path").startswith(folder))


def plain_fields(line: Column, sep: str) -> Column:
    """All fields of a line split on every ``sep``, no quote handling, trailing empties kept."""
    return F.split(line, regex_literal(sep), -1)


def csv_field_count(line: Column) -> Column:
    """Number of fields of a quote-aware CSV line."""
    unquoted = F.regexp_replace(line, _QUOTED_FIELD, "")
    return F.size(F.split(unquoted, ",", -1))


def csv_fields(line: Column, n: int) -> Column:
    """The first ``n`` fields of a quote-aware CSV line as ``struct<c0..>``; empty is null."""
    schema = ", ".join(f"c{i} string" for i in range(n))
    return F.from_csv(line, schema, {"quote": '"', "escape": '"', "mode": "PERMISSIVE"})


def records(lines: DataFrame, ds: Dataset, empty_as_null: bool = True, typed_id: bool = True) -> DataFrame:
    """Split a dataset's lines into its columns (missing fields null, extra ignored).

    Keeps ``path`` and ``line_no`` where ``lines`` has them; ``id`` becomes an int (null if not an integer).
    """
    if ds.quoted:
        parsed = lines.withColumn("_f", csv_fields(F.col("line"), len(ds.columns)))
        values = [F.col(f"_f.c{i}") for i in range(len(ds.columns))]
    else:
        parsed = lines.withColumn("_f", plain_fields(F.col("line"), ds.sep))
        values = [F.get(F.col("_f"), i) for i in range(len(ds.columns))]
    out = []
    for name, v in zip(ds.columns, values):
        if empty_as_null:
            v = F.nullif(v, F.lit(""))
        if name == "id" and typed_id:
            v = strict_int(v)
        out.append(v.alias(name))
    return parsed.select(*[c for c in ("path", "line_no") if c in lines.columns], *out)


def status(ds: Dataset) -> Column:
    """'header', 'bad_count', 'empty_key' or 'ok' for a line of ``ds``."""
    line = F.col("line")
    if ds.quoted:
        count = csv_field_count(line)
        first = F.coalesce(csv_fields(line, 1)["c0"], F.lit(""))
    else:
        count = F.size(plain_fields(line, ds.sep))
        first = F.get(plain_fields(line, ds.sep), 0)
    return (
        F.when(line == ds.header, "header")
        .when(count != len(ds.columns), "bad_count")
        .when(first == "", "empty_key")
        .otherwise("ok")
    )
