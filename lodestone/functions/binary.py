"""Cell byte encodings: UTF-8 text, 4-byte ints and order-preserving 8-byte keys.

Ints are big-endian two's complement. Keys are 8-byte big-endian longs with the
sign bit flipped, so unsigned byte order equals numeric order. All conversions
are built-in hex/unhex arithmetic and run inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SIGN = -(2 ** 63)


def utf8(text: Column) -> Column:
    return F.encode(text, "UTF-8")


def from_utf8(data: Column) -> Column:
    return F.decode(data, "UTF-8")


def int_bytes(value: Column) -> Column:
    """An int as 4 big-endian two's-complement bytes."""
    masked = value.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))
    return F.unhex(F.lpad(F.hex(masked), 8, "0"))


def bytes_to_int(data: Column) -> Column:
    """4 big-endian two's-complement bytes back to an int."""
    unsigned = F.conv(F.hex(data), 16, 10).cast("long")
    return F.when(unsigned >= 2 ** 31, unsigned - 2 ** 32).otherwise(unsigned).cast("int")


def long_bytes(value: Column) -> Column:
    """A long as 8 big-endian two's-complement bytes."""
    return F.unhex(F.lpad(F.hex(value.cast("long")), 16, "0"))


def ordered_long_key(value: Column) -> Column:
    """A long as 8 big-endian bytes with the sign bit flipped (sorts like the number)."""
    return long_bytes(value.cast("long").bitwiseXOR(F.lit(_SIGN)))


def ordered_key_to_long(data: Column) -> Column:
    """Inverse of :func:`ordered_long_key`."""
    unsigned = F.conv(F.hex(data), 16, 10).cast("decimal(20,0)")
    return (unsigned - F.lit(str(2 ** 63)).cast("decimal(20,0)")).cast("long")


def bytes_to_long(data: Column) -> Column:
    """8 big-endian two's-complement bytes back to a long."""
    return ordered_key_to_long(data).bitwiseXOR(F.lit(_SIGN))
