"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPLETED = "Completed"
CANCELLED = "Cancelled"
REFUNDED = "Refunded"
STATUSES = (COMPLETED, CANCELLED, REFUNDED)

# Last day the order history covers; later order dates are mistyped years.
DATA_END = "2025-12-31"

_EXACT = "decimal(38,0)"


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def cents(x) -> Column:
    """A 2-dp money value as an exact integer count of cents."""
    return (_c(x) * F.lit(100)).cast(_EXACT)


def round_ratio(num, den, scale: int) -> Column:
    """num / den rounded half away from zero to `scale` places, as a double.

    Both arguments must hold whole numbers (use `cents` for money).  The
    quotient is formed in exact integer arithmetic, so no binary-float or
    double-rounding error can move a tie.  NULL when den is 0 or NULL.
    """
    n = _c(num).cast(_EXACT)
    d = _c(den).cast(_EXACT)
    sign = F.signum(n) * F.signum(d)
    an, ad = F.abs(n), F.abs(d)
    p = F.lit(10 ** scale).cast(_EXACT)
    q = (F.lit(2).cast(_EXACT) * an * p + ad).cast(_EXACT)
    m = (F.lit(2).cast(_EXACT) * ad).cast(_EXACT)
    # floor(q / m) without a rounded decimal quotient: subtract the remainder first.
    whole = ((q - q % m) / m).cast(_EXACT)
    out = (sign * whole).cast("double") / F.lit(float(10 ** scale))
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast("double")).otherwise(
        F.when(n == 0, F.lit(0.0)).otherwise(out)
    )


def pct(part, whole, scale: int) -> Column:
    """100 * part / whole for money columns, half away from zero."""
    return round_ratio(cents(part) * 100, cents(whole), scale)



def month_label(d) -> Column:
    """'YYYY-MM' text of a date."""
    return F.date_format(_c(d), "yyyy-MM")


def month_index(d) -> Column:
    """year * 12 + month - 1; consecutive calendar months differ by 1."""
    return F.year(_c(d)) * 12 + F.month(_c(d)) - 1


def month_of_index(i) -> Column:
    """First day of the month with month_index i."""
    i = _c(i)
    return F.make_date(F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int"), F.lit(1))



def weekday_name(d) -> Column:
    """Full English day name (Monday .. Sunday)."""
    return F.date_format(_c(d), "EEEE")


def weekday_number(d) -> Column:
    """1 for Monday .. 7 for Sunday."""
    return ((F.dayofweek(_c(d)) + 5) % 7 + 1).cast("int")


def week_start(d) -> Column:
    """The Monday on or before the date."""
    return F.date_trunc("week", _c(d).cast("timestamp")).cast("date")


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / 86400).cast("int"))


def strip_space(s) -> Column:
    """Remove every kind of white space (tabs, no-break spaces, ...) at both ends."""
    ws = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"
    return F.regexp_replace(_c(s), f"^{ws}+|{ws}+$", "")


def title_case(s) -> Column:
    """In each run of letters the first is upper-case and the rest lower-case.

    This is Python's str.title: 'o'fallon' -> "O'Fallon", 'winston-salem' ->
    'Winston-Salem'.  Spark's initcap only splits on spaces, so split before
    every letter run instead and capitalize each piece.
    """
    pieces = F.split(F.lower(_c(s)), r"(?<=\P{L})(?=\p{L})")
    capped = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    return F.when(_c(s).isNull(), None).otherwise(F.array_join(capped, ""))


def email_is_valid(e) -> Column:
    """An '@' and a '.' after the last '@'; NULL gives false."""
    e = _c(e)
    return F.coalesce(e.contains("@") & F.substring_index(e, "@", -1).contains("."), F.lit(False))


def md5_uniform(x) -> Column:
    """A draw in [0, 1) from the first 8 hex digits of MD5 of the decimal text of x."""
    h = F.substring(F.md5(_c(x).cast("string")), 1, 8)
    return F.conv(h, 16, 10).cast("bigint") / F.lit(float(2 ** 32))



def safe_div(n, d) -> Column:
    """n / d as a double, NULL when d is 0 or NULL."""
    return F.try_divide(_c(n).cast("double"), F.nullif(_c(d).cast("double"), F.lit(0.0)))


def with_scalars(df, one_row):
    """Attach every column of a one-row DataFrame (a global aggregate) to
    each row of `df` as a scalar subquery.

    Spark evaluates the subquery once, merges subqueries over the same
    aggregate, and inlines the values: no join and no Cartesian product.
    """
    for c in one_row.columns:
        df = df.withColumn(c, one_row.select(c).scalar())
    return df
