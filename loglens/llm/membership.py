"""Set aside the rows that can't hold one of many wanted keys, before a join shuffles the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the whole map (2 MB, however many keys there are) and of each of its rows.
BITS, ROW_BITS = 2**24, 2**15


def split_by_keys(rows: DataFrame, wanted: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``keys`` may occur in ``wanted``, and rows whose keys certainly don't.

    The wanted keys' hashes are marked in a bitmap of fixed size, which every task gets. With more keys more
    rows count as possible, but never too few. Nulls are keys like any other. ``rows`` has no column ``_bits`` or ``_row``.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(BITS))
    bit = F.pmod(place, F.lit(ROW_BITS))
    bitmap = wanted.select((place / ROW_BITS).cast("int").alias("_row"), bit.alias("_bit")).groupBy("_row").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    joined = rows.withColumn("_row", (place / ROW_BITS).cast("int")).join(F.broadcast(bitmap), "_row", "left")

    def is_marked() -> Column:
        byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return F.coalesce(F.getbit(byte, F.pmod(bit, F.lit(8)).cast("int")) == 1, F.lit(False))

    return tuple(joined.where(wanted_here).drop("_row", "_bits") for wanted_here in (is_marked(), ~is_marked()))
