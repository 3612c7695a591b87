"""Leave out rows that a join would drop, before their wide columns are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the map of hashed keys: 2 MB, whatever the number of keys.
MAP_BITS = 1 << 24


def possibly_among(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``wanted``; none that is in it is lost.

    Keys are hashed into a bitmap of fixed size, so a few other rows stay (more of them,
    the more keys are wanted). A join must follow.
    """
    place = F.pmod(F.xxhash64(key), F.lit(MAP_BITS)) + 1
    maps = wanted.select(place.alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits")
    )
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    placed = rows.withColumn("_bucket", F.bitmap_bucket_number(place)).join(F.broadcast(maps), "_bucket")
    return placed.where(F.getbit(byte, (at % 8).cast("int")) == 1).select(rows.columns)
