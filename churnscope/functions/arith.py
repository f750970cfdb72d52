"""Safe arithmetic on columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num, den) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(F.col(num).cast("double") if isinstance(num, str) else num.cast("double"),
                        F.col(den).cast("double") if isinstance(den, str) else den.cast("double"))


def mean(c) -> Column:
    """Mean as a double: the exact sum over the count of non-null values.
    Spark's own mean of a decimal keeps only four places more than its input."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def pct(num, den) -> Column:
    """100 * num / den as a double, NULL when den is 0 or NULL."""
    return F.lit(100.0) * ratio(num, den)
