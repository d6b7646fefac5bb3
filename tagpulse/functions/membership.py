"""Picking a large table's rows by their keys while the table stays in place.

A set of keys becomes bitmaps, one bit for each place that a key can have,
cut into pieces of 4 KB.  The pieces are small enough to be sent to every task
that reads the table, so only rows that are wanted are ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Places for each key of a hashed set; one in so many other rows passes by chance.
PLACES_PER_KEY = 16
PIECE = 1 << 15


def _at_places(df: DataFrame, place: Column, taken: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``place`` is one of ``taken(place)``."""
    pieces = (
        taken.select(F.bitmap_bucket_number("place").alias("_piece"), F.bitmap_bit_position("place").alias("_bit"))
        # whole pieces come together here, so that no task sends a part of each
        .repartition("_piece")
        .groupBy("_piece")
        .agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    )
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = (F.bitmap_bucket_number(place) == F.col("_piece")) & (F.getbit(byte, (bit % 8).cast("int")) == 1)
    return df.join(F.broadcast(pieces), found, "left_semi")


def with_row_keys(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in ``keys``, exactly.

    The keys must come from ``monotonically_increasing_id``, whose values lie
    close together; keys far apart would take a piece each.
    """
    return _at_places(df, F.col(key), keys.select(F.col(key).alias("place")))


def likely_matches(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Every row of ``df`` whose ``key`` is in ``keys``, and a few others.

    It goes before a join that drops the others.  Keys may be any values;
    ``keys`` is read twice.
    """
    places = max(PIECE, PLACES_PER_KEY * keys.count())

    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(places)) + 1

    return _at_places(df, place(key), keys.where(F.col(key).isNotNull()).select(place(key).alias("place")))
