"""US Census region of a state name.

The lookup is a literal map, so Catalyst folds it into a constant and the
expression stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The four US Census regions and their 51 member names (50 states plus D.C.).
REGIONS: dict[str, list[str]] = {
    "NorthEast": [
        "Connecticut", "Maine", "Massachusetts", "New Hampshire", "New Jersey",
        "New York", "Pennsylvania", "Rhode Island", "Vermont",
    ],
    "MidWest": [
        "Illinois", "Indiana", "Iowa", "Kansas", "Michigan", "Minnesota", "Missouri",
        "Nebraska", "North Dakota", "Ohio", "South Dakota", "Wisconsin",
    ],
    "South": [
        "Alabama", "Arkansas", "Delaware", "Florida", "Georgia", "Kentucky", "Louisiana",
        "Maryland", "Mississippi", "North Carolina", "Oklahoma", "South Carolina",
        "Tennessee", "Texas", "Virginia", "Washington D.C.", "West Virginia",
    ],
    "West": [
        "Alaska", "Arizona", "California", "Colorado", "Hawaii", "Idaho", "Montana",
        "Nevada", "New Mexico", "Oregon", "Utah", "Washington", "Wyoming",
    ],
}


def _pairs() -> list[tuple[str, str]]:
    return [(name.lower(), region) for region, names in REGIONS.items() for name in names]


def region_map_sql() -> str:
    """The lower-case name to region map as a SQL literal."""
    args = ", ".join(f"'{k}', '{v}'" for k, v in _pairs())
    return f"map({args})"


def us_region(state: Column, strict: bool = False) -> Column:
    """Region of a state name compared case-insensitively, without trimming.

    Unknown, empty and null input give null; ``strict=True`` fails the query instead.
    """
    lookup = F.create_map(*[F.lit(x) for kv in _pairs() for x in kv])
    region = F.try_element_at(lookup, F.lower(state))
    if strict:
        return F.when(region.isNull(), F.raise_error(F.concat(F.lit("unknown US state: "), F.coalesce(state, F.lit("null"))))).otherwise(region)
    return region


def state_part(location: Column) -> Column:
    """Text before the first comma of a ``State, City`` location, untrimmed."""
    return F.substring_index(location, ",", 1)


def register_region_function(spark: SparkSession, name: str = "us_region", temporary: bool = True) -> str:
    """Create a SQL function ``name(s STRING) RETURNS STRING`` for the region lookup.

    Temporary functions last for the session; otherwise the function goes to the
    catalog under ``name`` (which may be qualified with a database).
    """
    kind = "TEMPORARY FUNCTION" if temporary else "FUNCTION"
    spark.sql(
        f"CREATE OR REPLACE {kind} {name}(s STRING) RETURNS STRING "
        f"RETURN try_element_at({region_map_sql()}, lower(s))"
    )
    return name


def region_values_sql() -> str:
    """The lookup as a SQL ``VALUES`` list of (lower-case name, region)."""
    return ", ".join(f"('{k}', '{v}')" for k, v in _pairs())
