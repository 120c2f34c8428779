"""Column expressions for the chi-square test on a 2x2 contingency table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each cell's column name to the pair of flag values it counts.
CONTINGENCY_CELLS = {
    "n00": (False, False),
    "n01": (False, True),
    "n10": (True, False),
    "n11": (True, True),
}

_MIN_P_VALUE = 1e-300


def yates_chi_square() -> Column:
    """Return the Yates-corrected statistic for :data:`CONTINGENCY_CELLS`, or null if a row or column total is 0."""
    a, b, c, d = (F.col(cell).cast("double") for cell in CONTINGENCY_CELLS)
    # The two products nearly cancel under independence, so subtract them as decimals to avoid precision loss.
    determinant = F.col("n00").cast("decimal(19,0)") * F.col("n11") - F.col("n01").cast(
        "decimal(19,0)"
    ) * F.col("n10")
    total = a + b + c + d
    corrected_diff = F.greatest(
        F.abs(determinant).cast("double") - total / 2, F.lit(0.0)
    )
    return F.try_divide(
        total * corrected_diff * corrected_diff, (a + b) * (c + d) * (a + c) * (b + d)
    )


def chi_square_p_value(statistic: Column) -> Column:
    """Return the upper-tail p-value for one degree of freedom. Values below 1e-300 are reported as 0."""
    # Spark has no built-in erfc, so call the bundled Apache Commons Math implementation.
    erfc = F.reflect(
        F.lit("org.apache.commons.math3.special.Erf"),
        F.lit("erfc"),
        F.sqrt(statistic / 2),
    )
    p_value = F.when(statistic.isNotNull(), erfc.cast("double"))
    return F.when(p_value < _MIN_P_VALUE, 0.0).otherwise(p_value)


def verdict(p_value: Column, alpha: float) -> Column:
    """Return the test decision for the null hypothesis that the two flags are independent."""
    return (
        F.when(p_value.isNull(), "insufficient_data")
        .when(p_value < alpha, "reject")
        .otherwise("fail_to_reject")
    )
