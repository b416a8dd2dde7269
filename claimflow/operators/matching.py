"""Rows that belong together without a common key: likely duplicate claims, and reversals with their payments."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.plans.warehouse import Warehouse

MAX_DAYS = 3
TOLERANCE = 0.05
#: Remittances that one task matches, about; more of them are spread over more tasks.
ROWS_PER_TASK = 200_000


def duplicate_claims(w: Warehouse, max_days: int = MAX_DAYS, tolerance: float = TOLERANCE) -> DataFrame:
    """Pairs of claims that probably bill one service of a patient twice.

    Both have the same patient and service line, dates of service at most `max_days` apart, and
    amounts that differ by at most `tolerance` of the larger one. Claims are dealt into cells of days
    and of amounts in steps of the tolerance, and meet only claims of their own and the adjoining
    cells. So a patient with very many claims never has all of them compared.
    """
    if max_days < 0 or not 0 <= tolerance < 1:
        raise ValueError("max_days can't be negative, and tolerance lies from 0 to below 1")
    amount = F.col("billed_amount")
    # A little wider than the tolerance, so that rounding of logarithms can't part a pair.
    step = -math.log1p(-tolerance) * 1.001 + 1e-9
    claims = (
        w.current_claims.where("date_of_service is not null")
        .select("claim_id", "patient_id", "service_line_id", "date_of_service", "claim_submission_date", "billed_amount")
        .withColumns(
            {
                "days": F.floor(F.unix_date("date_of_service") / (max_days + 1)),
                "size": F.when(amount == 0, F.lit(0)).otherwise(F.floor(F.log(F.abs(amount).cast("double")) / step)),
                "sign": F.signum(amount.cast("double")).cast("int"),
            }
        )
    )
    # Half of the adjoining cells: the pairs with the other half are found from there.
    cells = [(0, 0), (0, 1), (1, -1), (1, 0), (1, 1)]
    near = F.explode(F.array(*(F.struct(F.lit(d).alias("d"), F.lit(s).alias("s")) for d, s in cells))).alias("to")
    first = claims.select("*", near).withColumns({"days": F.col("days") + F.col("to.d"), "size": F.col("size") + F.col("to.s")})
    fields = ["claim_id", "date_of_service", "claim_submission_date", "billed_amount"]
    keys = ["patient_id", "service_line_id", "days", "size", "sign"]
    other = claims.select(*keys, F.struct(*fields).alias("y"))
    pairs = first.select(*keys, F.struct(*fields).alias("x"), (F.expr("to.d = 0 and to.s = 0")).alias("own_cell")).join(other, keys)
    apart = F.abs(F.datediff("x.date_of_service", "y.date_of_service"))
    difference = F.abs(F.col("x.billed_amount") - F.col("y.billed_amount"))
    allowed = F.lit(Decimal(str(tolerance))) * F.greatest(F.abs("x.billed_amount"), F.abs("y.billed_amount"))
    order = lambda side: F.struct(f"{side}.claim_submission_date", f"{side}.claim_id")
    x_first = order("x") < order("y")
    return pairs.where((~F.col("own_cell") | F.expr("x.claim_id < y.claim_id")) & (apart <= max_days) & (difference <= allowed)).select(
        F.when(x_first, F.col("x.claim_id")).otherwise(F.col("y.claim_id")).alias("claim_id"),
        F.when(x_first, F.col("y.claim_id")).otherwise(F.col("x.claim_id")).alias("duplicate_claim_id"),
        "patient_id",
        "service_line_id",
        apart.alias("days_apart"),
        difference.cast("decimal(12,2)").alias("amount_difference"),
    )


def reversal_matching(remittances: DataFrame) -> DataFrame:
    """Which payments each reversal cancels: the first ones of its claim that earlier reversals have left.

    All payments of a claim lie one after another on a scale of money, and so do the reversals.
    A reversal covers the stretch from where the one before it ended, but no more than the payments
    dated up to its own day; where the stretches overlap, money is cancelled. What a reversal has
    beyond that stays without a payment. Running totals give all stretches in one pass.
    """
    lines = remittances.where("paid_amount != 0").select("claim_id", "remit_id", "payment_date", "paid_amount")
    # One shuffle by claim serves the removal of copies, the totals and the join. Its tasks hold as many
    # rows however long the feed is.
    tasks = math.ceil(remittances.count() / ROWS_PER_TASK) or 1
    lines = lines.repartition(tasks, "claim_id").dropDuplicates(["claim_id", "remit_id"])
    paid = F.when(F.col("paid_amount") > 0, F.col("paid_amount")).otherwise(F.lit(0))
    taken = F.when(F.col("paid_amount") < 0, -F.col("paid_amount")).otherwise(F.lit(0))
    of_claim = Window.partitionBy("claim_id")
    by_day = of_claim.orderBy("payment_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    in_turn = of_claim.orderBy("payment_date", "remit_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = lines.select(
        "claim_id",
        "remit_id",
        "payment_date",
        "paid_amount",
        F.sum(paid).over(by_day).alias("payable"),
        F.sum(paid).over(in_turn).alias("paid_to"),
        F.sum(taken).over(in_turn).alias("taken_to"),
    )
    payments = totals.where("paid_amount > 0").select(
        "claim_id", F.col("remit_id").alias("payment_remit_id"), (F.col("paid_to") - F.col("paid_amount")).alias("paid_from"), "paid_to"
    )
    # Where payments once fell short, later reversals begin that much earlier.
    short = F.least(F.lit(0), F.min(F.col("payable") - F.col("taken_to")).over(in_turn))
    reversals = (
        totals.where("paid_amount < 0")
        .withColumn("ends", F.col("taken_to") + short)
        .withColumn("begins", F.coalesce(F.lag("ends").over(of_claim.orderBy("payment_date", "remit_id")), F.lit(0)))
        .select("claim_id", F.col("remit_id").alias("reversal_remit_id"), F.col("payment_date").alias("reversal_date"), "paid_amount", "begins", "ends")
    )
    # Each reversal meets its payments with its stretch; a second row, which meets none, holds what is left of it.
    stretch = F.struct("begins", "ends", F.lit(None).cast("decimal(12,2)").alias("rest"))
    none = F.lit(None)
    rest = F.struct(none.alias("begins"), none.alias("ends"), (-F.col("paid_amount") - (F.col("ends") - F.col("begins"))).alias("rest"))
    parts = reversals.select("claim_id", "reversal_remit_id", "reversal_date", F.inline(F.array(stretch, rest)))
    same = parts["claim_id"] == payments["claim_id"]
    pairs = parts.join(payments, same & (F.col("begins") < F.col("paid_to")) & (F.col("paid_from") < F.col("ends")), "left")
    overlap = F.least("ends", "paid_to") - F.greatest("begins", "paid_from")
    amount = F.when(F.col("paid_to").isNull(), F.col("rest")).otherwise(overlap).cast("decimal(12,2)")
    columns = ["reversal_remit_id", "payment_remit_id", parts["claim_id"], "reversal_date"]
    return pairs.select(*columns, amount.alias("cancelled_amount")).where("cancelled_amount > 0")


# Reference SQL (DuckDB), over the warehouse CTEs of claimflow.operators.derive.

DUPLICATE_CLAIMS_SQL = """
SELECT x.claim_id, y.claim_id AS duplicate_claim_id, x.patient_id, x.service_line_id,
    CAST(abs(date_diff('day', x.date_of_service, y.date_of_service)) AS INTEGER) AS days_apart,
    abs(x.billed_amount - y.billed_amount) AS amount_difference
FROM current_claims x JOIN current_claims y
    ON x.patient_id = y.patient_id AND x.service_line_id = y.service_line_id
    AND (x.claim_submission_date, x.claim_id) < (y.claim_submission_date, y.claim_id)
    AND abs(date_diff('day', x.date_of_service, y.date_of_service)) <= 3
    AND abs(x.billed_amount - y.billed_amount) <= 0.05 * greatest(abs(x.billed_amount), abs(y.billed_amount))
"""
