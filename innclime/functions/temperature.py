"""Temperature validation, averaging and unit conversion."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match the conversion used by the weather data: F = C / 0.5556 + 32, not the exact 5/9.
CELSIUS_PER_FAHRENHEIT = 0.5556
FREEZING_FAHRENHEIT = 32.0


def is_finite(column: str) -> Column:
    """Check that the value is not null, NaN or infinite, in a form that allows predicate pushdown.

    Spark orders NaN above infinity, so the upper bound excludes both.
    """
    in_bounds = f"{column} > double('-inf') and {column} < double('inf')"
    return F.expr(f"{column} is not null and {in_bounds}")


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(column), F.col(column))


def mean_c() -> Column:
    """Compute ``avg_tmpr_c`` as ``sum_c / n``, or null if the count is zero."""
    return F.expr("try_divide(sum_c, n) as avg_tmpr_c")


def mean_f() -> Column:
    """Compute ``avg_tmpr_f`` as ``sum_f / n_f``, or null if the count is zero."""
    return F.expr("try_divide(sum_f, n_f) as avg_tmpr_f")


def to_fahrenheit(celsius: Column) -> Column:
    """Convert Celsius to Fahrenheit."""
    return celsius / CELSIUS_PER_FAHRENHEIT + FREEZING_FAHRENHEIT


def to_celsius(fahrenheit: Column) -> Column:
    """Convert Fahrenheit to Celsius."""
    return (fahrenheit - FREEZING_FAHRENHEIT) * CELSIUS_PER_FAHRENHEIT
