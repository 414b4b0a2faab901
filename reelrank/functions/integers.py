"""Integer expressions for bit masks and for splitting large groups into buckets."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def shift_left(value: Column, bits: Column) -> Column:
    """Return ``value << bits`` as a 64-bit integer, with the shift amount given by a column."""
    return F.call_function("shiftleft", value.cast("long"), bits.cast("int"))


def power_of_two_floor(count: Column) -> Column:
    """Return the largest power of two that does not exceed a positive count."""
    return shift_left(F.lit(1), F.length(F.bin(count)) - 1)


def bucket_count(group_size: Column, bucket_size: int) -> Column:
    """Return the number of buckets of ``bucket_size`` needed for ``group_size`` members."""
    return F.ceil(group_size / bucket_size).cast("int")


def assign_bucket(key_col: str, n_buckets: Column) -> Column:
    """Hash ``key_col`` to a zero-based bucket id."""
    return F.pmod(F.xxhash64(key_col), n_buckets).cast("int")


def explode_buckets(n_buckets: Column) -> Column:
    """Replicate the row once for each bucket id."""
    return F.explode(F.sequence(F.lit(0), n_buckets - 1))
