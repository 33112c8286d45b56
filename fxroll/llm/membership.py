"""Picking rows by a large set of keys without shuffling the rows' texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the map, whatever the number of keys.
BITS = 1 << 23


def maybe_in(keys: DataFrame, key: str) -> Column:
    """A condition on column ``key`` that holds for every key of ``keys`` and for few others.

    The keys' hashes are gathered in a bitmap of at most 1 MB, so the condition
    has the same size for any table. The fuller the map, the more others pass.
    """
    place = F.pmod(F.xxhash64(F.col(key)), F.lit(BITS))
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    maps = keys.select(place.alias("p")).groupBy(F.bitmap_bucket_number("p").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits")).collect()
    if not maps:
        return F.lit(False)
    known = F.create_map(*[F.lit(x) for row in maps for x in (row["bucket"], bytes(row["bits"]))])
    byte = F.conv(F.hex(F.substr(known[bucket], (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    mask = F.element_at(F.array(*[F.lit(1 << k) for k in range(8)]), (bit % 8 + 1).cast("int"))
    return F.coalesce(byte.bitwiseAND(mask) != 0, F.lit(False))


def without(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose key is not in ``keys``; rows with a null key stay.

    Only rows that the bitmap cannot clear are joined, and so shuffled.
    """
    maybe = maybe_in(keys, key)
    return rows.filter(~maybe).unionByName(rows.filter(maybe).join(keys, key, "left_anti"))
