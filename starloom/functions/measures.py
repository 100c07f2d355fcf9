"""Rounding and overflow checks for converting doubles to storage types."""

import math
import re
from fractions import Fraction


def round_exact(number: str, places: int) -> str:
    """Round a double's exact binary value to a decimal, using half-even rounding for exact ties.

    For example, 2.675 is stored as 2.67499... and rounds to 2.67. Spark's ``round`` and ``bround``
    use the decimal string representation and return 2.68.

    Scaling by a power of ten can only change the result when the product is exactly halfway between
    two integers. The sign of the product's rounding error then breaks the tie. Splitting the number
    at float precision makes both partial products exact, so that error can be recovered. Valid for
    up to 15 total digits.
    """
    factor = f"{10**places}D"
    scaled = f"({number} * {factor})"
    high_part = f"double(float({number}))"
    error = (
        f"(({high_part} * {factor} - {scaled}) + ({number} - {high_part}) * {factor})"
    )
    correction = (
        f"if(abs({scaled} - rint({scaled})) = 0.5D, signum({error}) * 0.25D, 0D)"
    )
    return f"(CAST(bigint(rint({scaled} + {correction})) AS decimal(15,0)) * 1E-{places}BD)"


def round_to_decimal(number: str, places: int, decimal_type: str) -> str:
    """Round exactly to ``places``, then half away from zero to the scale of ``decimal_type``."""
    return f"CAST({round_exact(number, places)} AS {decimal_type})"


def fits_decimal(number: str, places: int, decimal_type: str) -> str:
    """Check, without rounding, whether the result of ``round_to_decimal`` would fit in ``decimal_type``."""
    precision, scale = map(int, re.findall(r"\d+", decimal_type))
    # Each distinct rounding step can increase the value by up to half a unit in the last place.
    rounding_margin = sum(Fraction(1, 2 * 10**digits) for digits in {places, scale})
    overflow_threshold = 10 ** (precision - scale) - rounding_margin
    bound = float(overflow_threshold)
    if bound < overflow_threshold:
        bound = math.nextafter(bound, math.inf)
    return f"abs({number}) < {bound!r}D"


def fits_int(number: str) -> str:
    """Check whether the number, truncated toward zero, fits in a signed 32-bit integer."""
    return f"({number} > {-(2**31) - 1}D AND {number} < {2**31}D)"
