"""The past as it was known then: receivables per month-end, what changed them, and provider data by date.

The feeds keep every version of a claim and every denial notice with the moment of its arrival. From
these, `balance_periods` makes one row for each stretch of month-ends over which a claim's balance
stayed as it was. Reports of any number of months then read each claim's few rows once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow import policy
from claimflow.functions import columns as C
from claimflow.operators import derive
from claimflow.plans.warehouse import Warehouse
from claimflow.sources.schemas import CLAIM_COLUMNS


def utc_day(moment: str) -> Column:
    """The day in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))


def balance_periods(w: Warehouse) -> DataFrame:
    """Balances by what was known: claim_id, submitted, from_month, to_month, balance.

    The balance held at the month-ends from `from_month` until before `to_month`, which is NULL
    for the last period. It is 0 while the claim is closed, settled or not yet submitted. A claim
    appears from its first version on; a later notice or version starts a new period.
    """
    known = F.last_day(utc_day("received_at")).alias("month")
    order = ("denial_date", "received_at", "notice_id")
    claim_fields = [c for c in CLAIM_COLUMNS if c != "claim_id"]
    version = F.struct("received_at", *(c for c in claim_fields if c != "received_at")).alias("version")
    notice = F.struct(*order, *(c for c in derive.NOTICE_FIELDS if c not in order)).alias("notice")
    arrived = (
        w.table("claims")
        .select("claim_id", known, version)
        .unionByName(w.table("denial_notices").select("claim_id", known, notice), allowMissingColumns=True)
        .groupBy("claim_id", "month")
        .agg(F.max_by("version", "version.received_at").alias("version"), F.max("notice").alias("notice"))
    )
    in_time = Window.partitionBy("claim_id").orderBy("month")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = arrived.select(
        "claim_id",
        "month",
        F.lead("month").over(in_time).alias("to_month"),
        F.last("version", ignorenulls=True).over(so_far).alias("version"),
        F.max("notice").over(so_far).alias("notice"),
    ).where("version is not null")
    priced = derive.claim_base(
        states.select("claim_id", "month", "to_month", "notice", *(F.col(f"version.{c}").alias(c) for c in claim_fields)),
        w.payer_terms,
        dt.date.max,
    ).withColumns({f"_n_{c}": F.col(f"notice.{c}") for c in derive.NOTICE_FIELDS})
    posted = derive.posted_claims(priced, dt.date.max)
    owed = F.when(F.col("is_open") & (F.col("outstanding_amount") > 0), F.col("outstanding_amount")).otherwise(F.lit(0))
    # A version that arrives before its submission date has no balance until then.
    submitted = F.last_day("claim_submission_date")
    period = lambda start, balance: F.struct(start.alias("from_month"), balance.cast("decimal(12,2)").alias("balance"))
    periods = F.when(submitted <= F.col("month"), F.array(period(F.col("month"), owed))).otherwise(
        F.array(period(F.col("month"), F.lit(0)), period(submitted, owed))
    )
    return (
        posted.select("claim_id", F.col("claim_submission_date").alias("submitted"), "to_month", F.explode(periods).alias("p"))
        .select("claim_id", "submitted", "p.from_month", "to_month", "p.balance")
        .where("to_month is null or from_month < to_month")
    )


def month_ends(w: Warehouse) -> DataFrame:
    """The calendar month-ends from the warehouse's start to its reporting date."""
    months = F.sequence(F.trunc(C.date_lit(w.start), "month"), C.date_lit(w.as_of), F.expr("interval 1 month"))
    return (
        w.spark.range(1)
        .where(C.date_lit(w.start) <= C.date_lit(w.as_of))
        .select(F.explode(months).alias("month"))
        .select(F.last_day("month").alias("month_end"))
        .where(F.col("month_end") <= C.date_lit(w.as_of))
    )


def receivables_history(w: Warehouse) -> DataFrame:
    """Open receivables per month-end and aging bucket, by the versions and notices that had arrived by then."""
    first = F.greatest(F.col("from_month"), F.last_day(C.date_lit(w.start)))
    last = F.least(F.coalesce(F.add_months("to_month", -1), C.date_lit(w.as_of)), C.date_lit(w.as_of))
    months = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("interval 1 month"))
    held = (
        balance_periods(w)
        .where((F.col("balance") > 0) & (F.trunc(first, "month") <= F.trunc(last, "month")))
        .select("submitted", "balance", F.explode(months).alias("month"))
        .select(F.last_day("month").alias("month_end"), "submitted", "balance")
        .groupBy("month_end", C.aging_bucket(C.days_between("month_end", "submitted")).alias("aging_bucket"))
        .agg(F.count(F.lit(1)).alias("claims"), F.sum("balance").alias("amount"))
    )
    buckets = month_ends(w).withColumn("aging_bucket", F.explode(F.array(*map(F.lit, policy.AGING_BUCKETS))))
    amount = F.coalesce("amount", F.lit(0)).cast("decimal(22,2)")
    return (
        buckets.join(held, ["month_end", "aging_bucket"], "left")
        .select("month_end", "aging_bucket", F.coalesce("claims", F.lit(0)).alias("claim_count"), amount.alias("outstanding_amount"))
        .withColumn("total", F.sum("outstanding_amount").over(Window.partitionBy("month_end")))
        .withColumn("pct_of_ar", F.coalesce(C.pct("outstanding_amount", "total", scale=2), F.lit(0.0)))
        .drop("total")
    )


def receivables_rollforward(w: Warehouse) -> DataFrame:
    """How each month's open receivables came about: opening + new + changed - cleared = closing.

    A balance changes only where one of a claim's periods follows another, so each change is
    counted once, in its month, and the totals run over the months alone.
    """
    before = F.coalesce(F.lag("balance").over(Window.partitionBy("claim_id").orderBy("from_month")), F.lit(0))
    kinds = {
        "new_amount": F.when(F.col("before") == 0, F.col("balance")),
        "changed_amount": F.when((F.col("before") > 0) & (F.col("balance") > 0), F.col("balance") - F.col("before")),
        "cleared_amount": F.when(F.col("balance") == 0, F.col("before")),
    }
    changes = balance_periods(w).withColumn("before", before).where("balance != before")
    # What happened before the first month only makes up its opening amount.
    earlier = F.last_day(F.add_months(C.date_lit(w.start), -1))
    monthly = changes.groupBy(F.greatest("from_month", earlier).alias("month_end")).agg(
        *(F.sum(amount).alias(name) for name, amount in kinds.items())
    )
    money = lambda x: x.cast("decimal(22,2)")
    filled = {name: money(F.coalesce(name, F.lit(0))) for name in kinds}
    all_months = month_ends(w).union(w.spark.range(1).select(earlier))
    # One row per month: a single task puts them in order.
    closing = F.sum(F.expr("new_amount + changed_amount - cleared_amount")).over(Window.orderBy("month_end"))
    rows = all_months.join(monthly, "month_end", "left").withColumns(filled).withColumn("closing_amount", money(closing))
    opening = money(F.expr("closing_amount - new_amount - changed_amount + cleared_amount"))
    return rows.where(F.col("month_end") > earlier).select(
        "month_end", opening.alias("opening_amount"), *kinds, "closing_amount"
    )


def claims_by_provider_history(w: Warehouse) -> DataFrame:
    """Each current claim with its provider's entry as it was at the start (UTC) of the date of service.

    The periods of a provider's entries don't overlap, so a claim matches one at most. Without a
    date of service, a known provider or an entry that early, the entry's columns are NULL.
    """
    day = F.unix_date("date_of_service").cast("long") * 86_400_000_000
    moment = lambda name, default: F.coalesce(F.unix_micros(name), F.lit(default)).alias(name)
    entries = derive.provider_history(w.table("providers"), w.table("provider_updates")).select(
        F.col("provider_id").alias("_provider"),
        "version",
        "provider_name",
        "specialty",
        F.col("facility_id").alias("provider_facility_id"),
        moment("valid_from", -(1 << 63)),
        moment("valid_to", (1 << 63) - 1),
    )
    valid = (F.col("provider_id") == F.col("_provider")) & (F.col("valid_from") <= day) & (day < F.col("valid_to"))
    return (
        w.current_claims.select("claim_id", "provider_id", "date_of_service")
        .join(entries, valid, "left")
        .select("claim_id", "provider_id", "date_of_service", "version", "provider_name", "specialty", "provider_facility_id")
    )


# Reference SQL (DuckDB), over the warehouse CTEs of claimflow.operators.derive.

CLAIMS_BY_PROVIDER_HISTORY_SQL = f"""
WITH entries AS ({derive.PROVIDER_HISTORY_SQL})
SELECT c.claim_id, c.provider_id, c.date_of_service, CAST(e.version AS INTEGER) AS version, e.provider_name,
    e.specialty, e.facility_id AS provider_facility_id
FROM current_claims c LEFT JOIN entries e ON e.provider_id = c.provider_id
    AND (e.valid_from IS NULL OR e.valid_from <= CAST(c.date_of_service AS TIMESTAMP))
    AND (e.valid_to IS NULL OR e.valid_to > CAST(c.date_of_service AS TIMESTAMP))
    AND c.date_of_service IS NOT NULL
"""
