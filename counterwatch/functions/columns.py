"""Built-in column expressions used across the operators.

Everything here returns a ``Column`` made of Spark built-ins, so it stays
inside whole-stage code generation; nothing runs row by row in Python.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from counterwatch.schemas import AMOUNT

# Statistic classes: the bit in stat_names.class and the class name it stands for.
CLASS_BITS = [
    (1, "User"),
    (2, "Redo"),
    (4, "Enqueue"),
    (8, "Cache"),
    (16, "Parallel Server"),
    (32, "OS"),
    (64, "SQL"),
    (128, "Debug"),
]


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def matches(name="name", metric_type="metric_type", name_like="%", type_like="%") -> Column:
    """Case-sensitive SQL LIKE on a metric's name and type; NULL never matches.

    Spark's LIKE takes a backslash as its escape character, so literal
    backslashes in a pattern are doubled to keep the SQL meaning.
    """
    n = name_like.replace("\\", "\\\\")
    t = type_like.replace("\\", "\\\\")
    return F.coalesce(_col(name).like(n) & _col(metric_type).like(t), F.lit(False))


def micros_to_seconds(micros) -> Column:
    """Exact ``round(micros / 1e6, 2)``, half away from zero, as decimal(28,2).

    Rounding at the 10^4 place first keeps the division exact, so no double
    rounding can shift a result that ends in a tie.
    """
    return (F.round(_col(micros), -4) / F.lit(1000000).cast("decimal(7,0)")).cast(AMOUNT)


def reset_delta(opening, closing) -> Column:
    """Usage between two cumulative readings, tolerant of resets and missing ends.

    A missing opening reading counts as 0; a missing closing reading gives 0;
    a negative difference means the counter restarted, so the closing reading
    itself is the usage.
    """
    o = F.coalesce(_col(opening), F.lit(0).cast(AMOUNT))
    c = _col(closing)
    d = (c - o).cast(AMOUNT)
    return F.when(c.isNull(), F.lit(0).cast(AMOUNT)).when(d < 0, c.cast(AMOUNT)).otherwise(d)


def scaled_greater(x, total, count, pct) -> Column:
    """Exact test of ``x > (total / count) * (1 + pct / 100)``.

    Cross-multiplied so decimals never pass through a double: NULL operands
    make the test false, and so does an empty count.
    """
    p = F.coalesce(_col(pct), F.lit(0).cast(AMOUNT))
    left = _col(x).cast("decimal(28,2)") * _col(count).cast("decimal(20,0)") * F.lit(100)
    right = _col(total) * (F.lit(100) + p)
    return F.coalesce(left > right, F.lit(False))


def spike_value(daily_min="daily_min", daily_avg="daily_avg", daily_max="daily_max") -> Column:
    """How far the daily peak stands above the average, relative to how far the
    average stands above the minimum. 0 when that divisor, NULL taken as 0, is
    not positive; a plain ratio, not a percent."""
    lo = _col(daily_min).cast("double")
    avg = _col(daily_avg).cast("double")
    hi = _col(daily_max).cast("double")
    divisor = F.coalesce(avg - lo, F.lit(0.0))
    return F.when(divisor <= 0, F.lit(0.0)).otherwise((hi - avg) / divisor)


def round2(x) -> Column:
    """Round a double to 2 places, half away from zero, as decimal(38,2).

    The double is first fixed to 6 decimal places, so a value printed as a
    tie (694478.055) rounds up even when its binary form lies just below.
    """
    return F.round(_col(x).cast("decimal(38,6)"), 2).cast("decimal(38,2)")


def plain_number(x) -> Column:
    """Number as report text: rounded to 2 places, no exponent, trailing zeros
    after the point dropped and no trailing point (1415.00 -> 1415)."""
    text = F.round(_col(x).cast("decimal(38,4)"), 2).cast("decimal(38,2)").cast("string")
    return F.regexp_replace(text, r"\.?0+$", "")
