"""Warehouse derivations: from raw feeds to the claims, denials, payments and
snapshot facts that every report reads.

Each function is DataFrame in, DataFrame out. Versioned feeds are collapsed
with ``max(struct(...))`` aggregates, which Spark computes partially on the map
side before shuffling on the key, so a re-delivered or versioned row never
travels twice. Joins between facts use ``claim_id``; the claim and notice
aggregates are both hash-partitioned on it, so their join needs no extra
exchange. Small reference tables are joined by Spark's size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow import policy
from claimflow.functions import columns as C
from claimflow.functions.keys import assign_business_keys
from claimflow.sources.schemas import CLAIM_COLUMNS, PROVIDER_COLUMNS


def latest_by_key(df: DataFrame, key: str | list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the greatest `order` tuple.

    Ties on the whole tuple must be identical rows (exact re-deliveries). Each
    column is its own ``max_by`` aggregate, so a report that needs few columns
    lets Catalyst drop the others from the aggregate and from the file scan.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rank = F.struct(*[F.col(c) for c in order]) if len(order) > 1 else F.col(order[0])
    values = [
        (F.max(c) if c == order[0] and len(order) == 1 else F.max_by(c, rank)).alias(c)
        for c in df.columns
        if c not in keys
    ]
    return df.groupBy(*keys).agg(*values).select(*df.columns)


def current_claims(claims: DataFrame) -> DataFrame:
    """The current version of each claim: latest received_at wins."""
    return latest_by_key(claims, "claim_id", ["received_at"]).select(*CLAIM_COLUMNS)


def contract_allowed_amounts(current: DataFrame, payer_terms: DataFrame) -> DataFrame:
    """Price each claim at min(1, contracted ratio) of billed, rounded half up to cents."""
    terms = payer_terms.select(
        "payer_id", F.least(F.col("allowed_ratio"), F.lit(1).cast("decimal(5,4)")).alias("ratio")
    )
    priced = current.select(
        "claim_id", "payer_id", "billed_amount", "patient_responsibility"
    ).join(terms, "payer_id", "left")
    allowed = F.round(F.col("billed_amount") * F.col("ratio"), 2).cast("decimal(12,2)")
    return priced.select(
        "claim_id",
        "payer_id",
        "billed_amount",
        F.col("ratio").cast("decimal(5,4)").alias("ratio"),
        allowed.alias("allowed_amount"),
        (allowed - F.coalesce(F.col("patient_responsibility"), F.lit(0)))
        .cast("decimal(12,2)")
        .alias("payer_portion"),
    )


def open_flag(status: str = "claim_status"):
    return F.col(status).isin(*policy.OPEN_STATUSES)


def outstanding(is_open, allowed="allowed_amount", paid="paid_amount", resp="patient_responsibility"):
    """max(0, allowed - paid - responsibility) on open claims, else 0; NULL allowed gives NULL."""
    balance = F.col(allowed) - F.col(paid) - F.coalesce(F.col(resp), F.lit(0))
    return (
        F.when(~is_open, F.lit(0))
        .when(F.col(allowed).isNull(), F.lit(None))
        .when(balance < 0, F.lit(0))
        .otherwise(balance)
        .cast("decimal(12,2)")
    )


def with_claim_flags(df: DataFrame) -> DataFrame:
    """(Re)compute is_open, outstanding_amount, is_paid and is_high_value."""
    is_open = open_flag()
    return df.withColumns(
        {
            "is_open": is_open,
            "outstanding_amount": outstanding(is_open),
            "is_paid": F.col("paid_amount") > 0,
            "is_high_value": F.col("billed_amount") >= F.lit(policy.HIGH_VALUE_BILLED),
        }
    )


def claim_base(current: DataFrame, payer_terms: DataFrame, as_of) -> DataFrame:
    """Current claims submitted by as_of, with allowed amount, age and flags."""
    submitted = current.where(F.col("claim_submission_date") <= C.date_lit(as_of))
    terms = payer_terms.select(
        "payer_id", F.least(F.col("allowed_ratio"), F.lit(1).cast("decimal(5,4)")).alias("_ratio")
    )
    priced = submitted.join(terms, "payer_id", "left").withColumns(
        {
            "allowed_amount": F.round(F.col("billed_amount") * F.col("_ratio"), 2).cast(
                "decimal(12,2)"
            ),
            "claim_age_days": C.days_between(C.date_lit(as_of), "claim_submission_date"),
        }
    )
    return with_claim_flags(priced).drop("_ratio")


FINANCIAL_COLUMNS = (
    "claim_id",
    "claim_status",
    "billed_amount",
    "allowed_amount",
    "paid_amount",
    "patient_responsibility",
    "outstanding_amount",
    "claim_age_days",
    "is_denied",
    "is_paid",
    "is_open",
    "is_high_value",
)


def claim_financials(base: DataFrame) -> DataFrame:
    return base.select(*FINANCIAL_COLUMNS)


def latest_notices(notices: DataFrame) -> DataFrame:
    """The latest notice per claim by (denial_date, received_at, notice_id)."""
    return latest_by_key(notices, "claim_id", ["denial_date", "received_at", "notice_id"])


NOTICE_FIELDS = (
    "notice_id",
    "denial_reason_id",
    "denial_date",
    "appeal_submitted_date",
    "appeal_outcome",
    "partial_recovery",
    "written_off",
)


def claims_with_notice(base: DataFrame, notices: DataFrame) -> DataFrame:
    """Claims with the fields of their latest denial notice (prefixed ``_n_``), if any.

    Both sides are aggregated on claim_id, so this left join reuses their
    partitioning; warehouse claims and denial records are projections of it,
    so the claim feed is collapsed once for both.
    """
    latest = latest_notices(notices).select(
        "claim_id", *[F.col(c).alias(f"_n_{c}") for c in NOTICE_FIELDS]
    )
    return base.join(latest, "claim_id", "left")


def _has_record():
    return F.col("is_denied") & F.col("_n_notice_id").isNotNull()


def _record_columns(as_of) -> dict[str, F.Column]:
    """Denial record fields computed from a claims_with_notice row."""
    denial_date = C.cap_date("_n_denial_date", as_of)
    appeal_date = C.cap_date("_n_appeal_submitted_date", as_of)
    outcome = F.col("_n_appeal_outcome")
    denied_amount = (
        F.when(F.col("allowed_amount") > 0, F.col("allowed_amount"))
        .otherwise(F.col("billed_amount"))
        .cast("decimal(12,2)")
    )
    status = (
        F.when(F.col("_n_appeal_submitted_date").isNull(), F.lit(policy.NOT_APPEALED))
        .when(outcome.isNull(), F.lit(policy.APPEAL_SUBMITTED))
        .otherwise(F.lit(policy.APPEAL_RESOLVED))
    )
    recovered = (
        F.when(outcome == policy.OVERTURNED, denied_amount)
        .when(outcome == policy.PARTIALLY_OVERTURNED, F.coalesce(F.col("_n_partial_recovery"), F.lit(0)))
        .otherwise(F.lit(0))
        .cast("decimal(12,2)")
    )
    return {
        "notice_id": F.col("_n_notice_id"),
        "denial_reason_id": F.col("_n_denial_reason_id"),
        "denial_date": denial_date,
        "denied_amount": denied_amount,
        "appeal_status": status,
        "appeal_submitted_date": appeal_date,
        "appeal_outcome": outcome,
        "recovered_amount": recovered,
        "days_to_appeal": C.days_between(appeal_date, denial_date),
        "written_off": F.col("_n_written_off"),
    }


def denial_facts(posted: DataFrame) -> DataFrame:
    """One denial record per denied claim with a notice, without its business key."""
    return posted.where(F.col("_r_notice_id").isNotNull()).select(
        "claim_id", *[F.col(f"_r_{name}").alias(name) for name in RECORD_FIELDS]
    )


DENIAL_COLUMNS = (
    "denial_id",
    "claim_id",
    "notice_id",
    "denial_reason_id",
    "denial_date",
    "denied_amount",
    "appeal_status",
    "appeal_submitted_date",
    "appeal_outcome",
    "recovered_amount",
    "days_to_appeal",
    "written_off",
)


def denied_claims(posted: DataFrame) -> DataFrame:
    """Denial records with the columns of their claim beside them, from the one row that holds both."""
    return posted.where(F.col("_r_notice_id").isNotNull()).select(
        *WAREHOUSE_CLAIM_COLUMNS, *[F.col(f"_r_{name}").alias(name) for name in RECORD_FIELDS]
    )


def denial_records(facts: DataFrame, *others: str) -> DataFrame:
    """Denial facts numbered DEN-000001.. by (denial_date, claim_id), with other columns if named."""
    keyed = assign_business_keys(facts, "denial_id", "DEN-", 6, ["denial_date", "claim_id"])
    return keyed.select(*DENIAL_COLUMNS, *others)


WAREHOUSE_CLAIM_COLUMNS = (
    "claim_id",
    "patient_id",
    "provider_id",
    "facility_id",
    "payer_id",
    "service_line_id",
    "date_of_service",
    "claim_submission_date",
    "claim_status",
    "billed_amount",
    "allowed_amount",
    "paid_amount",
    "patient_responsibility",
    "outstanding_amount",
    "claim_age_days",
    "is_denied",
    "is_paid",
    "is_open",
    "is_high_value",
)


RECORD_FIELDS = (
    "notice_id",
    "denial_reason_id",
    "denial_date",
    "denied_amount",
    "appeal_status",
    "appeal_submitted_date",
    "appeal_outcome",
    "recovered_amount",
    "days_to_appeal",
    "written_off",
)


def posted_claims(joined: DataFrame, as_of) -> DataFrame:
    """Claims with appeal outcomes posted, recomputed flags, and their denial record.

    The record's fields ride along as ``_r_`` columns (NULL without a record), so
    warehouse claims, denial records and the score inputs are all projections of
    one row per claim and never need to be joined back together.
    """
    rec = _record_columns(as_of)
    has = _has_record()
    appeal_status, outcome = rec["appeal_status"], rec["appeal_outcome"]
    status = (
        F.when(~has, F.col("claim_status"))
        .when(
            appeal_status == policy.NOT_APPEALED,
            F.when(F.col("_n_written_off"), F.lit("Closed")).otherwise(F.lit("Denied")),
        )
        .when(appeal_status == policy.APPEAL_SUBMITTED, F.lit("Appealed"))
        .when(outcome == policy.OVERTURNED, F.lit("Paid"))
        .when(outcome == policy.PARTIALLY_OVERTURNED, F.lit("Partially Paid"))
        .when(outcome == policy.UPHELD, F.lit("Closed"))
        .otherwise(F.col("claim_status"))
    )
    paid = F.when(has, F.col("paid_amount") + rec["recovered_amount"]).otherwise(F.col("paid_amount"))
    records = {f"_r_{name}": F.when(has, expr) for name, expr in rec.items()}
    updated = joined.withColumns(records).withColumns(
        {"claim_status": status, "paid_amount": paid.cast("decimal(12,2)")}
    )
    return with_claim_flags(updated)


def warehouse_claims(posted: DataFrame) -> DataFrame:
    """The warehouse claims fact: appeal outcomes posted, status, paid, flags and balance."""
    return posted.select(*WAREHOUSE_CLAIM_COLUMNS)


PAYMENT_COLUMNS = (
    "payment_id",
    "remit_id",
    "claim_id",
    "payment_date",
    "payer_id",
    "paid_amount",
    "payment_method",
    "days_to_payment",
)


def payment_facts(claims: DataFrame, remittances: DataFrame, as_of) -> DataFrame:
    """Positive remittances of known claims, deduplicated, with payer and lag."""
    positive = remittances.where(F.col("paid_amount") > 0).select(
        "remit_id", "claim_id", "payment_date", "paid_amount", "payment_method"
    )
    known = claims.select("claim_id", "payer_id", "claim_submission_date")
    # Copies of a remittance share claim_id, so deduplicating after the join on
    # claim_id reuses its partitioning instead of shuffling twice.
    joined = positive.join(known, "claim_id").dropDuplicates(["claim_id", "remit_id"])
    payment_date = C.cap_date("payment_date", as_of)
    return joined.select(
        "remit_id",
        "claim_id",
        payment_date.alias("payment_date"),
        "payer_id",
        "paid_amount",
        "payment_method",
        C.days_between(payment_date, "claim_submission_date").alias("days_to_payment"),
    )


def payment_ledger(facts: DataFrame) -> DataFrame:
    keyed = assign_business_keys(facts, "payment_id", "PMT-", 6, ["remit_id"])
    return keyed.select(*PAYMENT_COLUMNS)


def snapshot_facts(claims: DataFrame, start, as_of) -> DataFrame:
    """Open balances at every month-end from start to as_of on or after submission."""
    carrying = claims.where(F.col("is_open") & (F.col("outstanding_amount") > 0)).select(
        "claim_id", "claim_submission_date", "outstanding_amount"
    )
    first = F.greatest(
        F.trunc(C.date_lit(start), "month"), F.trunc(F.col("claim_submission_date"), "month")
    )
    last = F.trunc(C.date_lit(as_of), "month")
    months = F.when(
        first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
    ).otherwise(F.array().cast("array<date>"))
    exploded = carrying.select(
        "claim_id",
        "claim_submission_date",
        "outstanding_amount",
        F.explode(F.transform(months, F.last_day)).alias("snapshot_date"),
    ).where(
        (F.col("snapshot_date") >= C.date_lit(start))
        & (F.col("snapshot_date") <= C.date_lit(as_of))
        & (F.col("snapshot_date") >= F.col("claim_submission_date"))
    )
    return exploded.select(
        "claim_id",
        "snapshot_date",
        "outstanding_amount",
        C.aging_bucket(C.days_between("snapshot_date", "claim_submission_date")).alias(
            "aging_bucket"
        ),
    )


SNAPSHOT_COLUMNS = ("snapshot_id", "claim_id", "snapshot_date", "outstanding_amount", "aging_bucket")


def ar_snapshots(facts: DataFrame) -> DataFrame:
    keyed = assign_business_keys(facts, "snapshot_id", "SNP-", 7, ["snapshot_date", "claim_id"])
    return keyed.select(*SNAPSHOT_COLUMNS)


def calendar_dimension(spark, claims: DataFrame | None, start, end) -> DataFrame:
    """One row per day of [start, end], widened to cover every submission date."""
    if claims is not None:
        bounds = claims.agg(
            F.min("claim_submission_date").alias("lo"), F.max("claim_submission_date").alias("hi")
        )
    else:
        bounds = spark.range(1).select(
            F.lit(None).cast("date").alias("lo"), F.lit(None).cast("date").alias("hi")
        )
    s, e = C.date_lit(start), C.date_lit(end)
    lo = F.least(s, F.coalesce(F.col("lo"), s))
    hi = F.greatest(e, F.coalesce(F.col("hi"), e))
    days = bounds.where(e >= s).select(F.explode(F.sequence(lo, hi)).alias("date"))
    return days.select(
        F.date_format("date", "yyyyMMdd").cast("int").alias("date_id"),
        "date",
        F.month("date").alias("month"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.quarter("date").alias("quarter"),
        F.year("date").alias("year"),
        F.weekofyear("date").alias("week_of_year"),
    )


AGE_BANDS = ((17, "0-17"), (34, "18-34"), (49, "35-49"), (64, "50-64"))


def patient_age_groups(patients: DataFrame, as_of) -> DataFrame:
    """Age in years as of the reporting date and its band; negative ages get no band."""
    age = (F.year(C.date_lit(as_of)) - F.col("birth_year")).cast("int")
    band = F.when(age < 0, F.lit(None))
    for upper, name in AGE_BANDS:
        band = band.when(age <= upper, F.lit(name))
    band = band.when(age.isNotNull(), F.lit("65+"))
    return patients.select("patient_id", age.alias("age"), band.alias("age_group"))


def upsert_dimension(current: DataFrame, updates: DataFrame, key: str, order: list[str] | None = None) -> DataFrame:
    """Insert new keys and replace existing ones; rows of keys absent from the updates stay.

    With `order`, the update with the greatest order tuple wins per key; exact
    repeated update rows count once.
    """
    columns = current.columns
    extra = [c for c in (order or []) if c not in columns]
    latest = latest_by_key(updates.select(*columns, *extra), key, order) if order else updates
    latest = latest.select(*columns)
    kept = current.select(*columns).join(latest.select(key), key, "left_anti")
    return kept.unionByName(latest)


def provider_directory_upsert(providers: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace changed providers by their latest change, insert new ones, keep the rest.

    Ties on updated_at go to the greatest provider_name, then npi_fake (binary order).
    """
    return upsert_dimension(
        providers.select(*PROVIDER_COLUMNS),
        updates.select(*PROVIDER_COLUMNS, "updated_at"),
        "provider_id",
        ["updated_at", "provider_name", "npi_fake"],
    )


def provider_history(providers: DataFrame, updates: DataFrame) -> DataFrame:
    """Every state that a provider's directory entry has held, with its validity period.

    The entry as first given has no start, the last one no end. Changes at the same time
    count once, by the rule of `provider_directory_upsert`.
    """
    changes = latest_by_key(
        updates.select(*PROVIDER_COLUMNS, "updated_at"), ["provider_id", "updated_at"], ["provider_name", "npi_fake"]
    )
    first = providers.select(*PROVIDER_COLUMNS).distinct().withColumn("updated_at", F.lit(None).cast("timestamp"))
    in_time = Window.partitionBy("provider_id").orderBy(F.col("updated_at").asc_nulls_first())
    following = F.lead("updated_at").over(in_time)
    return first.unionByName(changes).select(
        "provider_id",
        F.row_number().over(in_time).alias("version"),
        *[c for c in PROVIDER_COLUMNS if c != "provider_id"],
        F.col("updated_at").alias("valid_from"),
        following.alias("valid_to"),
        following.isNull().alias("is_current"),
    )


# Reference SQL (DuckDB) -------------------------------------------------------
# An independent statement of the warehouse derivations above, used by the
# tests to check the Spark plans. Raw feeds are views named after the feeds.
# {as_of} and {start} are ISO dates.

WAREHOUSE_CTES_SQL = """
current_claims AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY received_at DESC) AS rn
        FROM claims) WHERE rn = 1
),
claim_base AS (
    SELECT c.*,
        CAST(round(c.billed_amount * least(t.allowed_ratio, 1.0), 2) AS DECIMAL(12,2)) AS allowed_amount,
        CAST(date_diff('day', c.claim_submission_date, DATE '{as_of}') AS INTEGER) AS claim_age_days
    FROM current_claims c LEFT JOIN payer_terms t ON c.payer_id = t.payer_id
    WHERE c.claim_submission_date <= DATE '{as_of}'
),
claim_fin AS (
    SELECT *,
        CAST(CASE WHEN claim_status NOT IN ('Submitted','Under Review','Denied','Appealed','Partially Paid') THEN 0
                  WHEN allowed_amount IS NULL THEN NULL
                  ELSE greatest(allowed_amount - paid_amount - coalesce(patient_responsibility, 0), 0)
             END AS DECIMAL(12,2)) AS outstanding_amount,
        claim_status IN ('Submitted','Under Review','Denied','Appealed','Partially Paid') AS is_open,
        paid_amount > 0 AS is_paid,
        billed_amount >= 10000 AS is_high_value
    FROM claim_base
),
latest_notice AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY claim_id
                                     ORDER BY denial_date DESC, received_at DESC, notice_id DESC) AS rn
        FROM denial_notices) WHERE rn = 1
),
denial_facts AS (
    SELECT n.claim_id, n.notice_id, n.denial_reason_id,
        CASE WHEN n.denial_date > DATE '{as_of}' THEN DATE '{as_of}' ELSE n.denial_date END AS denial_date,
        CAST(CASE WHEN f.allowed_amount > 0 THEN f.allowed_amount ELSE f.billed_amount END AS DECIMAL(12,2))
            AS denied_amount,
        CASE WHEN n.appeal_submitted_date IS NULL THEN 'Not Appealed'
             WHEN n.appeal_outcome IS NULL THEN 'Appeal Submitted'
             ELSE 'Appeal Resolved' END AS appeal_status,
        CASE WHEN n.appeal_submitted_date > DATE '{as_of}' THEN DATE '{as_of}'
             ELSE n.appeal_submitted_date END AS appeal_submitted_date,
        n.appeal_outcome,
        CAST(CASE WHEN n.appeal_outcome = 'Overturned'
                      THEN (CASE WHEN f.allowed_amount > 0 THEN f.allowed_amount ELSE f.billed_amount END)
                  WHEN n.appeal_outcome = 'Partially Overturned' THEN coalesce(n.partial_recovery, 0)
                  ELSE 0 END AS DECIMAL(12,2)) AS recovered_amount,
        n.written_off
    FROM claim_fin f JOIN latest_notice n ON f.claim_id = n.claim_id
    WHERE f.is_denied
),
denial_records AS (
    SELECT 'DEN-' || printf('%06d', row_number() OVER (ORDER BY denial_date, claim_id)) AS denial_id,
        claim_id, notice_id, denial_reason_id, denial_date, denied_amount, appeal_status,
        appeal_submitted_date, appeal_outcome, recovered_amount,
        CAST(date_diff('day', denial_date, appeal_submitted_date) AS INTEGER) AS days_to_appeal,
        written_off
    FROM denial_facts
),
posted AS (
    SELECT b.* EXCLUDE (claim_status, paid_amount),
        CASE WHEN d.claim_id IS NULL THEN b.claim_status
             WHEN d.appeal_status = 'Not Appealed' THEN CASE WHEN d.written_off THEN 'Closed' ELSE 'Denied' END
             WHEN d.appeal_status = 'Appeal Submitted' THEN 'Appealed'
             WHEN d.appeal_outcome = 'Overturned' THEN 'Paid'
             WHEN d.appeal_outcome = 'Partially Overturned' THEN 'Partially Paid'
             WHEN d.appeal_outcome = 'Upheld' THEN 'Closed'
             ELSE b.claim_status END AS claim_status,
        CAST(b.paid_amount + coalesce(d.recovered_amount, 0) AS DECIMAL(12,2)) AS paid_amount
    FROM claim_base b LEFT JOIN denial_facts d ON b.claim_id = d.claim_id
),
wc AS (
    SELECT claim_id, patient_id, provider_id, facility_id, payer_id, service_line_id, date_of_service,
        claim_submission_date, claim_status, billed_amount, allowed_amount, paid_amount,
        patient_responsibility,
        CAST(CASE WHEN claim_status NOT IN ('Submitted','Under Review','Denied','Appealed','Partially Paid') THEN 0
                  WHEN allowed_amount IS NULL THEN NULL
                  ELSE greatest(allowed_amount - paid_amount - coalesce(patient_responsibility, 0), 0)
             END AS DECIMAL(12,2)) AS outstanding_amount,
        claim_age_days, is_denied, paid_amount > 0 AS is_paid,
        claim_status IN ('Submitted','Under Review','Denied','Appealed','Partially Paid') AS is_open,
        billed_amount >= 10000 AS is_high_value
    FROM posted
),
pay_facts AS (
    SELECT r.remit_id, r.claim_id,
        CASE WHEN r.payment_date > DATE '{as_of}' THEN DATE '{as_of}' ELSE r.payment_date END AS payment_date,
        c.payer_id, r.paid_amount, r.payment_method,
        CAST(date_diff('day', c.claim_submission_date,
             CASE WHEN r.payment_date > DATE '{as_of}' THEN DATE '{as_of}' ELSE r.payment_date END) AS INTEGER)
            AS days_to_payment
    FROM (SELECT DISTINCT remit_id, claim_id, payment_date, paid_amount, payment_method
          FROM remittances WHERE paid_amount > 0) r
    JOIN wc c ON r.claim_id = c.claim_id
),
payment_ledger AS (
    SELECT 'PMT-' || printf('%06d', row_number() OVER (ORDER BY remit_id)) AS payment_id, *
    FROM pay_facts
),
month_ends AS (
    SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS snapshot_date
    FROM range(date_trunc('month', DATE '{start}'), DATE '{as_of}' + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(m)
),
snap_facts AS (
    SELECT c.claim_id, e.snapshot_date, c.outstanding_amount,
        CASE WHEN date_diff('day', c.claim_submission_date, e.snapshot_date) <= 30 THEN '0-30'
             WHEN date_diff('day', c.claim_submission_date, e.snapshot_date) <= 60 THEN '31-60'
             WHEN date_diff('day', c.claim_submission_date, e.snapshot_date) <= 90 THEN '61-90'
             ELSE '90+' END AS aging_bucket
    FROM wc c JOIN month_ends e
      ON e.snapshot_date >= c.claim_submission_date
     AND e.snapshot_date >= DATE '{start}' AND e.snapshot_date <= DATE '{as_of}'
    WHERE c.is_open AND c.outstanding_amount > 0
),
ar_snapshots AS (
    SELECT 'SNP-' || printf('%07d', row_number() OVER (ORDER BY snapshot_date, claim_id)) AS snapshot_id, *
    FROM snap_facts
),
latest_update AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY provider_id
            ORDER BY updated_at DESC, encode(provider_name) DESC, encode(npi_fake) DESC) AS rn
        FROM (SELECT DISTINCT * FROM provider_updates)) WHERE rn = 1
),
directory AS (
    SELECT provider_id, provider_name, specialty, facility_id, city, state, npi_fake FROM providers
    WHERE provider_id NOT IN (SELECT provider_id FROM latest_update)
    UNION ALL
    SELECT provider_id, provider_name, specialty, facility_id, city, state, npi_fake FROM latest_update
)
"""


def sql_pct(num: str, den: str, places: int = 2, factor: int = 100, cents: bool = False) -> str:
    """SQL for factor x num / den rounded half away from zero, in exact integers."""
    unit = 100 if cents else 1
    n = f"CAST(({num}) * {unit} AS HUGEINT)"
    d = f"CAST(({den}) * {unit} AS HUGEINT)"
    scale = 10**places
    q = f"((2 * {factor * scale} * abs({n}) + abs({d})) // (2 * abs({d})))"
    return (
        f"(CASE WHEN ({den}) = 0 OR ({den}) IS NULL THEN NULL "
        f"ELSE CAST(sign({n}) * sign({d}) * {q} AS DOUBLE) / {scale}.0 END)"
    )


def sql_bucket(days: str) -> str:
    return (
        f"(CASE WHEN {days} <= 30 THEN '0-30' WHEN {days} <= 60 THEN '31-60' "
        f"WHEN {days} <= 90 THEN '61-90' WHEN {days} IS NOT NULL THEN '90+' END)"
    )


def reference_sql(select_sql: str, as_of="2026-06-30", start="2025-01-01") -> str:
    """A full DuckDB statement: the warehouse CTEs followed by `select_sql`."""
    ctes = WAREHOUSE_CTES_SQL.replace("{as_of}", str(as_of)).replace("{start}", str(start))
    body = select_sql.replace("{as_of}", str(as_of)).replace("{start}", str(start)).strip()
    if body[:4].upper() == "WITH":
        return "WITH " + ctes.strip() + ",\n" + body[4:].strip()
    return "WITH " + ctes.strip() + "\n" + body


CURRENT_CLAIMS_SQL = "SELECT * FROM current_claims"
CLAIM_FINANCIALS_SQL = """
SELECT claim_id, claim_status, billed_amount, allowed_amount, paid_amount, patient_responsibility,
       outstanding_amount, claim_age_days, is_denied, is_paid, is_open, is_high_value
FROM claim_fin
"""
CONTRACT_ALLOWED_AMOUNTS_SQL = """
SELECT c.claim_id, c.payer_id, c.billed_amount, CAST(least(t.allowed_ratio, 1.0) AS DECIMAL(5,4)) AS ratio,
       CAST(round(c.billed_amount * least(t.allowed_ratio, 1.0), 2) AS DECIMAL(12,2)) AS allowed_amount,
       CAST(round(c.billed_amount * least(t.allowed_ratio, 1.0), 2) - coalesce(c.patient_responsibility, 0)
            AS DECIMAL(12,2)) AS payer_portion
FROM current_claims c LEFT JOIN payer_terms t ON c.payer_id = t.payer_id
"""
DENIAL_RECORDS_SQL = "SELECT * FROM denial_records"
WAREHOUSE_CLAIMS_SQL = "SELECT * FROM wc"
PAYMENT_LEDGER_SQL = """
SELECT payment_id, remit_id, claim_id, payment_date, payer_id, paid_amount, payment_method, days_to_payment
FROM payment_ledger
"""
AR_SNAPSHOTS_SQL = "SELECT snapshot_id, claim_id, snapshot_date, outstanding_amount, aging_bucket FROM ar_snapshots"
PROVIDER_DIRECTORY_SQL = "SELECT * FROM directory"
PATIENT_AGE_GROUPS_SQL = """
SELECT patient_id, CAST(year(DATE '{as_of}') - birth_year AS INTEGER) AS age,
    CASE WHEN year(DATE '{as_of}') - birth_year < 0 THEN NULL
         WHEN year(DATE '{as_of}') - birth_year <= 17 THEN '0-17'
         WHEN year(DATE '{as_of}') - birth_year <= 34 THEN '18-34'
         WHEN year(DATE '{as_of}') - birth_year <= 49 THEN '35-49'
         WHEN year(DATE '{as_of}') - birth_year <= 64 THEN '50-64'
         WHEN birth_year IS NOT NULL THEN '65+' END AS age_group
FROM patients
"""
CALENDAR_DIMENSION_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, CAST(d AS DATE) AS date,
       CAST(month(d) AS INTEGER) AS month, strftime(d, '%B') AS month_name,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year
FROM (SELECT CAST(x AS DATE) AS d FROM range(
        (SELECT least(DATE '{start}', coalesce(min(claim_submission_date), DATE '{start}')) FROM claims),
        (SELECT greatest(DATE '{as_of}', coalesce(max(claim_submission_date), DATE '{as_of}')) FROM claims)
            + INTERVAL 1 DAY,
        INTERVAL 1 DAY) t(x))
"""

PROVIDER_HISTORY_SQL = """
WITH changes AS (
    SELECT * FROM provider_updates
    QUALIFY row_number() OVER (PARTITION BY provider_id, updated_at ORDER BY provider_name DESC, npi_fake DESC) = 1),
states AS (
    SELECT DISTINCT provider_id, provider_name, specialty, facility_id, city, state, npi_fake,
        CAST(NULL AS TIMESTAMPTZ) AS valid_from FROM providers
    UNION ALL
    SELECT provider_id, provider_name, specialty, facility_id, city, state, npi_fake, updated_at FROM changes),
periods AS (
    SELECT *, row_number() OVER p AS version, lead(valid_from) OVER p AS valid_to
    FROM states WINDOW p AS (PARTITION BY provider_id ORDER BY valid_from NULLS FIRST))
SELECT provider_id, version, provider_name, specialty, facility_id, city, state, npi_fake, valid_from, valid_to,
    valid_to IS NULL AS is_current
FROM periods
"""
