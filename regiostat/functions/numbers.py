"""Reading numbers out of raw text fields, and rounding them.

The delivered files hold every value as text.  A field is a *number* when,
after trimming spaces, it is a plain decimal written with a `.`: an optional
sign, digits, an optional point and more digits.  Empty text, `NA`, decimal
commas, exponents and Java-only spellings such as `1f` or `Infinity` are not
numbers and read as NULL.  An *integer* is the same without a point.

All helpers build JVM-side Column expressions, so they stay inside Spark's
generated code instead of calling Python per row.  Given a string, a helper
treats it as a SQL expression (a column name is one) and builds the whole
expression from one SQL text: a plan that parses a hundred fields is then
assembled with one call per column instead of one per function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text with `.` as the separator, after trimming spaces.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
# Plain integer text, after trimming spaces.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Digits, one comma and digits: a number written with a decimal comma.
COMMA_DECIMAL_PATTERN = r"^[+-]?[0-9]+,[0-9]+$"

# Exact decimal used for sums and means: up to 14 integer digits and 6
# fractional digits per value; Spark widens sums by 10 more digits.
EXACT = "decimal(20,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_sql(x: str, dtype: str = "double") -> str:
    """SQL text reading expression `x` as a number of type `dtype`, NULL when not a number."""
    t = f"trim({x})"
    return f"CASE WHEN {t} RLIKE '{NUMBER_PATTERN}' THEN try_cast({t} AS {dtype}) END"


def integer_sql(x: str, dtype: str = "int") -> str:
    """SQL text reading expression `x` as an integer, NULL when not an integer."""
    t = f"trim({x})"
    return f"CASE WHEN {t} RLIKE '{INTEGER_PATTERN}' THEN try_cast({t} AS {dtype}) END"


def truncated_sql(x: str) -> str:
    """SQL text reading expression `x` as a number truncated toward zero, as a bigint."""
    return f"try_cast({number_sql(x, 'decimal(38,6)')} AS bigint)"


def is_number_text(c: Column | str) -> Column:
    """True when the text is a number by the reading rules, false otherwise."""
    return F.coalesce(F.trim(_col(c)).rlike(NUMBER_PATTERN), F.lit(False))


def is_integer_text(c: Column | str) -> Column:
    """True when the text is an integer by the reading rules."""
    return F.coalesce(F.trim(_col(c)).rlike(INTEGER_PATTERN), F.lit(False))


def to_number(c: Column | str) -> Column:
    """The text read as a double, NULL when it is not a number."""
    if isinstance(c, str):
        return F.expr(number_sql(c))
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def to_decimal(c: Column | str, dtype: str = EXACT) -> Column:
    """The text read as an exact decimal, NULL when it is not a number."""
    if isinstance(c, str):
        return F.expr(number_sql(c, dtype))
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(dtype))


def to_integer(c: Column | str, dtype: str = "int") -> Column:
    """The text read as an integer, NULL when it is not an integer or overflows."""
    if isinstance(c, str):
        return F.expr(integer_sql(c, dtype))
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(dtype))


def truncated(c: Column | str) -> Column:
    """The text read as a number and truncated toward zero, as a long.

    `21`, `021` and `21.9` give 21; `-0.5` gives 0; `2A` gives NULL.
    """
    if isinstance(c, str):
        return F.expr(truncated_sql(c))
    return to_decimal(c, "decimal(38,6)").try_cast("long")


def round_half_up(c: Column | str, digits: int = 2) -> Column:
    """Round half away from zero on the value's shortest decimal form.

    Spark rounds a double through its shortest decimal representation, so
    1.005 gives 1.01 and 6.375 gives 6.38; decimals round exactly.
    """
    return F.round(_col(c), digits)


def ratio_half_up(num: Column | str, den: Column | str, digits: int = 2,
                  scale: float = 1.0) -> Column:
    """`scale * num / den` in double arithmetic, rounded half away from zero.

    NULL when the denominator is 0 or NULL.
    """
    n, d = _col(num), _col(den)
    value = F.lit(scale) * n.cast("double") / d.cast("double")
    return F.when(d != 0, F.round(value, digits))


def mean_half_up(total: Column | str, count: Column | str, digits: int = 2) -> Column:
    """Exact mean `total / count` rounded half away from zero, as a double.

    `total` is an exact decimal sum and `count` the number of values.  The
    quotient uses integer division on decimals, so no intermediate rounding
    can move a value across a half:
    sign(S) * ((2 * |S| * 10^d + N) div (2 * N)) / 10^d.
    NULL when the count is 0 or the total is NULL.
    """
    s, n = _col(total), _col(count).cast("decimal(20,0)")
    twice_scaled = F.abs(s) * F.lit(2 * 10 ** digits).cast(f"decimal({digits + 2},0)")
    q = F.call_function("div", twice_scaled + n, n * F.lit(2).cast("decimal(1,0)"))
    signed = F.when(s < 0, -q).otherwise(q)
    return F.when(n > 0, signed.cast("double") / F.lit(float(10 ** digits)))
