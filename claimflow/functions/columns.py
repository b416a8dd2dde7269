"""Column builders shared by every report: buckets, flags, exact rounding, text.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen and cost nothing beyond the columns they read.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimflow import policy


def col_or(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_lit(d: _dt.date | str) -> Column:
    if isinstance(d, str):
        d = _dt.date.fromisoformat(d)
    return F.lit(d)


def aging_bucket(days: Column | str) -> Column:
    """0-30 up to 30 days, 31-60 up to 60, 61-90 up to 90, else 90+; NULL stays NULL."""
    d = col_or(days)
    return (
        F.when(d <= 30, F.lit("0-30"))
        .when(d <= 60, F.lit("31-60"))
        .when(d <= 90, F.lit("61-90"))
        .when(d.isNotNull(), F.lit("90+"))
    )


def bucket_order(bucket: Column | str) -> Column:
    b = col_or(bucket)
    expr = F.when(b == policy.AGING_BUCKETS[0], F.lit(1))
    for i, name in enumerate(policy.AGING_BUCKETS[1:], start=2):
        expr = expr.when(b == name, F.lit(i))
    return expr.otherwise(F.lit(len(policy.AGING_BUCKETS) + 1))


def priority_rank(priority: Column | str) -> Column:
    """Urgent 0, High 1, Medium 2, Low 3, anything else 4."""
    p = col_or(priority)
    expr = F.when(p == policy.TASK_PRIORITIES[0], F.lit(0))
    for i, name in enumerate(policy.TASK_PRIORITIES[1:], start=1):
        expr = expr.when(p == name, F.lit(i))
    return expr.otherwise(F.lit(len(policy.TASK_PRIORITIES)))


def tier_order(tier: Column | str) -> Column:
    t = col_or(tier)
    expr = F.when(t == policy.PRIORITY_TIERS[0], F.lit(1))
    for i, name in enumerate(policy.PRIORITY_TIERS[1:], start=2):
        expr = expr.when(t == name, F.lit(i))
    return expr.otherwise(F.lit(len(policy.PRIORITY_TIERS) + 1))


def is_active_task(status: Column | str = "status") -> Column:
    return col_or(status).isin(*policy.ACTIVE_TASK_STATUSES)


def is_overdue_task(as_of, status: Column | str = "status", due: Column | str = "due_date") -> Column:
    return is_active_task(status) & (col_or(due) < date_lit(as_of))


def days_between(later: Column | str, earlier: Column | str) -> Column:
    return F.datediff(col_or(later), col_or(earlier))


def cap_date(d: Column | str, as_of) -> Column:
    """The date, or as_of when it lies later; NULL stays NULL."""
    c = col_or(d)
    return F.when(c > date_lit(as_of), date_lit(as_of)).otherwise(c)


def _units(c: Column, scale: int) -> Column:
    if scale:
        c = c * F.lit(10**scale)
    return c.cast("decimal(38,0)")


def round_ratio(
    num: Column | str,
    den: Column | str,
    places: int = 2,
    factor: int = 100,
    scale: int = 0,
) -> Column:
    """factor x num / den rounded half away from zero to `places`, as a double.

    The division is done on exact integers (`scale` decimal places of the
    inputs are shifted into the integer part first), so a ratio that lies
    exactly on a half is never mis-rounded by binary floating point.
    NULL when den is 0 or NULL.
    """
    n = _units(col_or(num), scale)
    d = _units(col_or(den), scale)
    an, ad = F.abs(n), F.abs(d)
    top = an * F.lit(2 * factor * 10**places) + ad
    bottom = ad * F.lit(2)
    quotient = ((top - top % bottom) / bottom).cast("decimal(38,0)")
    signed = F.when(F.signum(n) * F.signum(d) < 0, -quotient).otherwise(quotient)
    return F.when(d != 0, (signed.cast("double") / F.lit(float(10**places))))


def pct(num: Column | str, den: Column | str, places: int = 2, scale: int = 0) -> Column:
    """Percentage 100 x num / den, rounded half up; NULL on a zero denominator."""
    return round_ratio(num, den, places=places, factor=100, scale=scale)


def mean_rounded(total: Column | str, count: Column | str, places: int = 1) -> Column:
    """sum / count rounded half up, for integer sums such as day counts."""
    return round_ratio(total, count, places=places, factor=1, scale=0)


def fraction(num: Column | str, den: Column | str) -> Column:
    """Unrounded num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(col_or(num).cast("double"), col_or(den).cast("double"))


def money_text(amount: Column | str) -> Column:
    """12345.5 -> '12,345.50'."""
    return F.format_number(col_or(amount), 2)


def whole_dollar_text(amount: Column | str) -> Column:
    """Whole dollars with separators, rounded half to even: 1234.5 -> '1,234'."""
    return F.format_number(col_or(amount), 0)


def combine_rows(base, *one_row_frames):
    """Attach the columns of one-row aggregates to every row of `base`.

    Each aggregate becomes a scalar subquery, which Spark evaluates once and
    inlines as a value, so no join (and no cross product) is planned.
    """
    out = base
    names = list(base.columns)
    for i, frame in enumerate(one_row_frames):
        packed = f"_scalar{i}"
        out = out.withColumn(packed, frame.select(F.struct(*frame.columns).alias(packed)).scalar())
        names.extend(F.col(f"{packed}.{c}").alias(c) for c in frame.columns)
    return out.select(*[F.col(n) if isinstance(n, str) else n for n in names])


def dec_lit(value, precision: int = 38, scale: int = 10) -> Column:
    return F.lit(Decimal(str(value))).cast(f"decimal({precision},{scale})")


def month_label(d: Column | str) -> Column:
    """'Jan 2025' style label of a date's month."""
    return F.date_format(col_or(d), "MMM yyyy")


def page_limit(limit: int, most: int) -> int:
    """The rows asked for; more than a page can have is an error, not a shorter page."""
    if not 0 <= int(limit) <= most:
        raise ValueError(f"limit must lie between 0 and {most}")
    return int(limit)
