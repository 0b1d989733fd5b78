"""Order-independent summation of finite doubles, so that 0.1, 0.2 and 0.7 always sum to 1.

Each value is converted to a decimal through its string representation. No decimal type covers the full double range,
so values are bucketed into bands of twelve orders of magnitude, and each band is summed as decimals. Band 0 covers
10^-6 to 10^6. Add `band` to the grouping key, sum `digits`, then combine each group's bands with `total`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM_DECIMAL_TYPE = "DECIMAL(38, 20)"
_BAND_POWERS = 12


def band(column: str) -> Column:
    """Return the index of the value's magnitude band."""
    return F.zeroifnull(F.floor(F.log10(F.abs(column)) / _BAND_POWERS + 0.5)).cast(
        "int"
    )


def digits(column: str) -> Column:
    """Return the value as a decimal scaled to its magnitude band."""
    text = F.col(column).cast("string")
    exponent = (
        F.zeroifnull(F.regexp_extract(text, "E(.+)", 1).try_cast("int"))
        - band(column) * _BAND_POWERS
    )
    scaled = F.concat_ws("E", F.substring_index(text, "E", 1), exponent)
    return F.when(band(column) == 0, text).otherwise(scaled).cast(SUM_DECIMAL_TYPE)


def total(band_sums: Column | str, divisor: Column | int = 1) -> Column:
    """Return the sum of an array of (`band`, `digits`) structs, divided by an integer `divisor`, as a double."""

    def to_double(band_sum: Column) -> Column:
        return F.concat_ws(
            "E", band_sum["digits"] / divisor, band_sum["band"] * _BAND_POWERS
        ).cast("double")

    # Add the largest bands first so that small values are not lost to rounding when large ones cancel out.
    return F.aggregate(
        F.sort_array(band_sums, asc=False),
        F.lit(0.0),
        lambda acc, band_sum: acc + to_double(band_sum),
    )
