"""Percentages with an explicit rounding mode."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, when


def percentage(part: Column, total: Column, halves_to_even: bool = False) -> Column:
    """Return 100 * part / total rounded to two decimals, or 0 if total is 0.

    Rounds half up unless `halves_to_even` is set. Both inputs are counts. Uses integer division
    because a double cannot distinguish an exact tie from a value very close to it.
    """
    scaled = part * 10_000
    hundredths = call_function("div", scaled, total)
    midpoint_diff = 2 * (scaled % total) - total
    round_up_on_tie = hundredths % 2 == 1 if halves_to_even else lit(True)
    round_up = (midpoint_diff > 0) | ((midpoint_diff == 0) & round_up_on_tie)
    return when(total > 0, (hundredths + round_up.cast("long")) / 100).otherwise(0.0)
