"""Date range expressions for rows with `arrival` and `departure` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dates are bucketed into blocks of 2**9 days.
BLOCK_BITS = 9


def has_valid_date_range() -> Column:
    """True where both dates are non-null and arrival is on or before departure."""
    return F.col("arrival") <= F.col("departure")


def has_nights() -> Column:
    """True where the stay lasts at least one night."""
    return F.col("arrival") < F.col("departure")


def overlaps_date_range(start: Column, end: Column) -> Column:
    """True where the stay overlaps the range `start` to `end`. Both ranges are inclusive."""
    return (
        has_valid_date_range()
        & (F.col("arrival") <= end)
        & (F.col("departure") >= start)
    )


def nights() -> Column:
    """Return the number of nights; null if either date is null or the range is reversed."""
    return F.when(has_valid_date_range(), F.datediff("departure", "arrival"))


def last_night() -> Column:
    """Return the date on which the last night of the stay begins."""
    return F.date_sub("departure", 1)


def date_range_to_bins(start: Column, end: Column) -> Column:
    """Return the non-overlapping bins that cover the dates `start` to `end`, inclusive.

    A bin is a single day (even ids) or a full block of days (odd ids). Typical stays use only day
    bins; blocks limit a stay with a mistyped year to thousands of bins rather than millions.
    """
    start, end = F.unix_date(start), F.unix_date(end)
    start_block = F.shiftright(start, BLOCK_BITS) + 1
    end_block = F.shiftright(end, BLOCK_BITS)

    def build_bins(lower: Column, upper: Column, parity: int) -> Column:
        return F.sequence(2 * lower + parity, 2 * upper - 1, F.lit(2))

    head = build_bins(start, F.shiftleft(start_block, BLOCK_BITS), 0)
    tail = build_bins(F.shiftleft(end_block, BLOCK_BITS), end + 1, 0)
    with_blocks = F.concat(head, build_bins(start_block, end_block, 1), tail)
    return F.when(start_block < end_block, with_blocks).otherwise(
        build_bins(start, end + 1, 0)
    )


def date_to_bins(day: Column) -> tuple[Column, Column]:
    """Return the day bin and the block bin that contain a date."""
    epoch_day = F.unix_date(day)
    return 2 * epoch_day, 2 * F.shiftright(epoch_day, BLOCK_BITS) + 1
