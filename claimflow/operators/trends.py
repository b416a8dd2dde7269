"""Per payer over time: how long claims stay unpaid, and when denials become more frequent."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions import columns as C
from claimflow.plans.warehouse import Warehouse

BASELINE_END = dt.date(2025, 7, 1)
ODDS = 1.5
THRESHOLD = 10.0


def time_to_payment_curves(w: Warehouse) -> DataFrame:
    """Share of each payer's claims that is still unpaid after so many days since submission.

    This is the Kaplan-Meier estimate: a claim without a payment counts among those at risk up to its
    age, so young claims neither count as paid nor as never paid. One row per payer and day with a
    first payment. Claims are added up by payer and day before anything is put in order.
    """
    first = w.payment_facts.groupBy("claim_id").agg(F.min("days_to_payment").alias("paid_after"))
    seen = w.claims.select("claim_id", "payer_id", "claim_age_days").join(first, "claim_id", "left")
    daily = seen.groupBy(
        "payer_id", F.greatest(F.coalesce("paid_after", "claim_age_days"), F.lit(0)).cast("int").alias("day")
    ).agg(F.count("paid_after").alias("paid_claims"), F.count(F.lit(1)).alias("claims"))
    of_payer = Window.partitionBy("payer_id")
    onward = of_payer.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = of_payer.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        daily.withColumn("at_risk", F.sum("claims").over(onward))
        .where("paid_claims > 0")
        .withColumn("unpaid_share", F.product(1 - F.col("paid_claims") / F.col("at_risk")).over(so_far))
        .select("payer_id", "day", "at_risk", "paid_claims", "unpaid_share")
    )


def denial_rate_shifts(
    w: Warehouse, baseline_end: dt.date = BASELINE_END, odds: float = ODDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Daily evidence that a payer denies more than before, with an alarm when it is strong enough.

    Each denial adds to a payer's score and each claim takes off what its rate before `baseline_end`
    makes likely, for a rise of the denial odds by `odds`. The score never falls below 0 and starts
    anew after an alarm, so ordinary ups and downs don't add up. Claims are counted per day first;
    what is then put in order is one payer's days, however many claims it has.
    """
    claims = w.current_claims.select("payer_id", F.col("claim_submission_date").alias("day"), "is_denied")
    daily = claims.groupBy("payer_id", "day").agg(
        F.count(F.lit(1)).alias("total_claims"), F.count_if("is_denied").alias("denied_claims")
    )
    early = F.col("day") < C.date_lit(baseline_end)
    total = lambda name: F.sum(F.when(early, F.col(name)))
    history = daily.groupBy("payer_id").agg(
        (total("denied_claims") / total("total_claims")).alias("base_rate"),
        F.sort_array(F.collect_list(F.when(~early, F.struct("day", "total_claims", "denied_claims")))).alias("days"),
    )
    expected = F.log(1 + (odds - 1) * F.col("base_rate"))

    def following(done, day):
        last = F.element_at(done, -1)
        previous = F.when((F.size(done) == 0) | last["alarm"], F.lit(0.0)).otherwise(last["score"])
        score = F.greatest(F.lit(0.0), previous + day["denied_claims"] * math.log(odds) - day["total_claims"] * expected)
        row = F.struct(
            day["day"].alias("day"),
            day["total_claims"].alias("total_claims"),
            day["denied_claims"].alias("denied_claims"),
            score.alias("score"),
            (score >= threshold).alias("alarm"),
        )
        return F.concat(done, F.array(row))

    rows = "array<struct<day date, total_claims bigint, denied_claims bigint, score double, alarm boolean>>"
    scored = F.aggregate("days", F.array().cast(rows), following)
    return history.where("base_rate is not null").select("payer_id", F.explode(scored).alias("row")).select("payer_id", "row.*")


# Reference SQL (DuckDB), over the warehouse CTEs of claimflow.operators.derive.

TIME_TO_PAYMENT_CURVES_SQL = """
WITH seen AS (
    SELECT c.payer_id, p.first_day IS NOT NULL AS paid, greatest(coalesce(p.first_day, c.claim_age_days), 0) AS day
    FROM wc c LEFT JOIN (SELECT claim_id, min(days_to_payment) AS first_day FROM pay_facts GROUP BY 1) p USING (claim_id)),
daily AS (
    SELECT payer_id, day, count(*) FILTER (WHERE paid) AS paid_claims,
        CAST(sum(count(*)) OVER (PARTITION BY payer_id ORDER BY day DESC) AS BIGINT) AS at_risk
    FROM seen GROUP BY 1, 2)
SELECT payer_id, CAST(day AS INTEGER) AS day, at_risk, paid_claims,
    product(1 - paid_claims / at_risk) OVER (PARTITION BY payer_id ORDER BY day) AS unpaid_share
FROM daily WHERE paid_claims > 0
"""
