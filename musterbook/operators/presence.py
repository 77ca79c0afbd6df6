"""Count distinct polls with bitmaps, so a full day of presence is shuffled as a single row.

Each timestamp is split into a half-hour slot of the day, stored as a bit, and a base timestamp,
`page`. On-schedule polls share one page per day, and a delayed poll gets its own page, so the
counts are exact for arbitrary timestamps.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.functions.times import MICROS_PER_MINUTE
from musterbook.operators.joins import repartition_by_keys, get_shuffle_partition_count
from musterbook.scratch import materialize

_SLOT_MICROS = 30 * MICROS_PER_MINUTE
_SLOTS_PER_DAY = 48


def build_poll_bitmaps(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Build a `polls` bitmap per `keys` and `page`, a base timestamp on the date of the polls."""
    micros = F.unix_micros("datetime")
    slot = F.floor(F.pmod(micros, _SLOT_MICROS * _SLOTS_PER_DAY) / _SLOT_MICROS)
    page = F.timestamp_micros(micros - slot * _SLOT_MICROS)
    slot_mask = F.call_function("shiftleft", F.lit(1).cast("long"), slot.cast("int"))
    return rows.groupBy(*keys, page.alias("page")).agg(
        F.bit_or(slot_mask).alias("polls")
    )


def total_polls() -> Column:
    """Return an aggregate expression that counts the polls in a group of bitmaps."""
    return F.sum(F.bit_count("polls"))


def polls_in_hour(hour: int) -> Column:
    """Count the polls in a bitmap that fall within the given hour of the day."""
    return F.bit_count(F.col("polls").bitwiseAND(0b11 << 2 * hour))


def count_polls(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Count distinct `datetime` values per `keys` as `poll_count`."""
    bitmaps = build_poll_bitmaps(rows, *keys)
    return bitmaps.groupBy(*bitmaps.columns[: len(keys)]).agg(
        total_polls().alias("poll_count")
    )


def aggregate_attendance(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Count distinct users (`user_count`) and user-poll pairs (`user_polls`) per `keys`."""
    return aggregate_attendance_from_bitmaps(build_poll_bitmaps(rows, *keys, "user_id"))


def aggregate_attendance_from_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Aggregate attendance from one bitmap per user and page, grouping by all other columns."""
    keys = [
        name for name in bitmaps.columns if name not in ("user_id", "page", "polls")
    ]
    return bitmaps.groupBy(*keys).agg(
        F.count_distinct("user_id").alias("user_count"),
        total_polls().alias("user_polls"),
    )


def pack_timestamps(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Collect the distinct `datetime` values per `keys` into a sorted `stamps` array.

    This greatly shrinks a history that repeats the same values at every poll or load. Include a
    time period in the keys to bound the array size.
    """
    return rows.groupBy(*keys).agg(
        F.sort_array(F.collect_set("datetime")).alias("stamps")
    )


def repartition_packed(
    packed: DataFrame, *keys: str, in_ranges: bool = False
) -> DataFrame:
    """Hash- or range-partition the output of `pack_timestamps` by `keys` across all tasks.

    The n-th timestamp is shifted back by n half hours for the shuffle. Consecutive polls then have
    equal values and compress to a few bytes regardless of array length. The shift is reversed
    afterwards, so it is lossless for irregular timestamps too.
    """

    def shift_timestamps(rows: DataFrame, step_micros: int) -> DataFrame:
        def shift(timestamp: Column, index: Column) -> Column:
            return F.timestamp_micros(
                F.unix_micros(timestamp) + index.cast("long") * step_micros
            )

        return rows.withColumn("stamps", F.transform("stamps", shift))

    encoded = shift_timestamps(packed, -_SLOT_MICROS)
    if in_ranges:
        return shift_timestamps(
            encoded.repartitionByRange(get_shuffle_partition_count(encoded), *keys),
            _SLOT_MICROS,
        )
    return shift_timestamps(repartition_by_keys(encoded, *keys), _SLOT_MICROS)


def sightings(packed: DataFrame) -> DataFrame:
    """Explode packed timestamps into one row per `datetime`, preserving the partitioning."""
    return packed.withColumn("datetime", F.explode("stamps")).drop("stamps")


def condensed(rows: DataFrame, columns: Sequence[str], period: Column) -> DataFrame:
    """Materialize packed timestamps per `period` and `columns`, so consumers share one scan."""
    return materialize(
        pack_timestamps(rows, *columns, period).select(*columns, "stamps")
    )


def unpack_partitioned_by(packed: DataFrame, *keys: str) -> DataFrame:
    """Range-partition by `keys`, then explode the packed timestamps.

    The result can be grouped by `keys` and any additional columns without another shuffle. Range
    partitioning colocates rows with the same leading key for partial aggregation before the next
    shuffle, while still spreading a hot leading key across many tasks.
    """
    return sightings(
        packed.repartitionByRange(get_shuffle_partition_count(packed), *keys)
    )
