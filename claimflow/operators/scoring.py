"""Explainable claim priority: point factors, score, tier, drivers and summaries,
plus the next best action, the top open task and the joined claims view.

The score is computed from scalar columns with ``when`` chains, so it stays in
whole-stage codegen; the driver list is only built (as an array sorted per
row, then exploded) when a report asks for drivers. The payer denial rate is a
per-payer aggregate joined back on payer_id. Jobs store it first, so that Spark
knows its size and broadcasts it, and the claims are never shuffled by payer.

``scored_view`` is the row that a refresh stores once per claim. A warehouse that
was given those rows (``use_scored_view``) answers every scored report from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow import policy
from claimflow.functions import columns as C
from claimflow.operators import derive
from claimflow.plans.warehouse import Warehouse


def payer_rates(w: Warehouse) -> DataFrame:
    """Denied and total claims per payer over all warehouse claims.

    Posting appeals changes neither, so the claims before posting are read, without their notices.
    """
    return w.memo("payer_rates", lambda: rates_of_payers(w.claim_base))


def rates_of_payers(claims: DataFrame) -> DataFrame:
    return claims.groupBy("payer_id").agg(
        F.count(F.lit(1)).alias("_payer_claims"),
        F.count_if(F.col("is_denied")).alias("_payer_denied"),
    )


def claims_with_denial(w: Warehouse) -> DataFrame:
    """Warehouse claims with their denial record and its reason, as columns that start with ``_``.

    Built from the posted claims, where each claim already carries its record,
    so no claim-to-denial join is needed.
    """

    def build():
        reasons = w.denial_reasons.select(
            F.col("denial_reason_id").alias("_reason_id"),
            F.col("denial_code").alias("_code"),
            F.col("denial_category").alias("_category"),
            F.col("denial_description").alias("_description"),
            F.col("preventable_flag").alias("_preventable"),
        )
        rows = w.posted.select(
            *derive.WAREHOUSE_CLAIM_COLUMNS,
            F.col("_r_denial_reason_id").alias("_reason_id"),
            F.col("_r_denied_amount").alias("_denied"),
            F.col("_r_recovered_amount").alias("_recovered"),
            F.col("_r_appeal_status").alias("_appeal_status"),
            F.col("_r_appeal_submitted_date").alias("_appeal_date"),
            F.col("_r_appeal_outcome").alias("_appeal_outcome"),
            F.col("_r_days_to_appeal").alias("_days_to_appeal"),
            F.col("_r_denial_date").alias("_denial_date"),
            F.col("_r_notice_id").isNotNull().alias("_has_denial"),
        )
        return rows.join(reasons, "_reason_id", "left").drop("_reason_id")

    return w.memo("claims_with_denial", build)


def score_inputs(w: Warehouse) -> DataFrame:
    """Warehouse claims with their denial record, reason and payer rate."""
    return w.memo("score_inputs", lambda: claims_with_denial(w).join(payer_rates(w), "payer_id", "left"))


def factor_points(as_of) -> dict[str, F.Column]:
    """Points of each factor from scalar columns; the first matching band wins."""
    denied = F.col("is_denied")
    amount = F.coalesce(F.col("_denied"), F.lit(0))
    balance = F.col("outstanding_amount")
    age = F.col("claim_age_days")
    payer_denied = F.col("_payer_denied") * 100
    payer_total = F.col("_payer_claims")
    since = C.days_between(C.date_lit(as_of), "_denial_date")
    not_appealed = denied & (F.col("_appeal_status") == policy.NOT_APPEALED) & F.col(
        "_denial_date"
    ).isNotNull()
    category = F.lit(0)
    cat_expr = None
    for name, pts in policy.CATEGORY_POINTS.items():
        cond = F.col("_category") == name
        cat_expr = F.when(cond, F.lit(pts)) if cat_expr is None else cat_expr.when(cond, F.lit(pts))
    category = F.when(denied, cat_expr.otherwise(F.lit(0))).otherwise(F.lit(0))
    return {
        "high_value_denial": F.when(denied & (amount > 5000), F.lit(30))
        .when(denied & (amount >= 2500), F.lit(20))
        .otherwise(F.lit(0)),
        "aging": F.when((balance > 1000) & (age > 90), F.lit(25))
        .when((balance > 1000) & (age > 60), F.lit(18))
        .when((balance > 1000) & (age > 30), F.lit(10))
        .otherwise(F.lit(0)),
        "payer_risk": F.when(payer_denied > payer_total * 20, F.lit(15))
        .when(payer_denied >= payer_total * 15, F.lit(10))
        .otherwise(F.lit(0)),
        "appeal_urgency": F.when(not_appealed & (since > 20), F.lit(20))
        .when(not_appealed & (since >= 10), F.lit(15))
        .otherwise(F.lit(0)),
        "denial_category": category,
        "exposure": F.when(balance > 10000, F.lit(15))
        .when(balance >= 5000, F.lit(10))
        .when(balance >= 1000, F.lit(5))
        .otherwise(F.lit(0)),
    }


def tier(score: F.Column) -> F.Column:
    expr = None
    for name, floor in policy.TIER_FLOORS:
        expr = F.when(score >= floor, F.lit(name)) if expr is None else expr.when(score >= floor, F.lit(name))
    return expr.otherwise(F.lit("Monitor"))


def scored_claims(w: Warehouse) -> DataFrame:
    """score_inputs plus one points column per factor, raw points, score, tier, top factor."""

    def build():
        points = factor_points(w.as_of)
        df = score_inputs(w).withColumns({f"_p_{k}": v for k, v in points.items()})
        raw = sum((F.col(f"_p_{k}") for k in policy.FACTORS), F.lit(0))
        top = None
        best = F.greatest(*[F.col(f"_p_{k}") for k in policy.FACTORS])
        for k in policy.FACTORS:
            cond = (F.col(f"_p_{k}") == best) & (best > 0)
            top = F.when(cond, F.lit(k)) if top is None else top.when(cond, F.lit(k))
        df = df.withColumns({"raw_points": raw.cast("int")})
        return df.withColumns(
            {
                "priority_score": F.least(F.col("raw_points"), F.lit(100)).cast("int"),
                "top_driver_category": top,
            }
        ).withColumn("priority_tier", tier(F.col("priority_score")))

    return w.memo("scored_claims", build)


def priority_scores(w: Warehouse) -> DataFrame:
    return scored_claims(w).select(
        "claim_id", "raw_points", "priority_score", "priority_tier", "top_driver_category"
    )


def _labels() -> dict[str, F.Column]:
    p = {k: F.col(f"_p_{k}") for k in policy.FACTORS}
    return {
        "high_value_denial": F.when(p["high_value_denial"] == 30, F.lit(policy.LABEL_DENIAL_HIGH))
        .otherwise(F.lit(policy.LABEL_DENIAL_MID)),
        "aging": F.when(p["aging"] == 25, F.lit(policy.LABEL_AGED_90))
        .when(p["aging"] == 18, F.lit(policy.LABEL_AGED_60))
        .otherwise(F.lit(policy.LABEL_AGED_30)),
        "payer_risk": F.when(p["payer_risk"] == 15, F.lit(policy.LABEL_PAYER_HIGH))
        .otherwise(F.lit(policy.LABEL_PAYER_MID)),
        "appeal_urgency": F.when(p["appeal_urgency"] == 20, F.lit(policy.LABEL_APPEAL_LATE))
        .otherwise(F.lit(policy.LABEL_APPEAL_SOON)),
        "denial_category": F.concat(F.col("_category"), F.lit(" denial")),
        "exposure": F.when(p["exposure"] == 15, F.lit(policy.LABEL_EXPOSURE_HIGH))
        .when(p["exposure"] == 10, F.lit(policy.LABEL_EXPOSURE_MID))
        .otherwise(F.lit(policy.LABEL_EXPOSURE_LOW)),
    }


def driver_array(df_labels: dict[str, F.Column] | None = None) -> F.Column:
    """Sorted array<struct<neg_points, factor_order, category, points, label>> of scoring factors."""
    labels = df_labels or _labels()
    entries = F.array(
        *[
            F.struct(
                (-F.col(f"_p_{k}")).alias("neg_points"),
                F.lit(i).alias("factor_order"),
                F.lit(k).alias("category"),
                F.col(f"_p_{k}").alias("points"),
                labels[k].alias("label"),
            )
            for i, k in enumerate(policy.FACTORS)
        ]
    )
    return F.array_sort(F.filter(entries, lambda e: e["points"] > 0))


def with_drivers(w: Warehouse) -> DataFrame:
    return w.memo(
        "with_drivers", lambda: scored_claims(w).withColumn("_drivers", driver_array())
    )


def priority_drivers(w: Warehouse) -> DataFrame:
    return drivers_of(with_drivers(w))


def drivers_of(rows: DataFrame) -> DataFrame:
    """One row per claim and driver, most points first."""
    exploded = rows.select("claim_id", F.posexplode("_drivers").alias("pos", "d"))
    return exploded.select(
        "claim_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("d.category").alias("category"),
        F.col("d.points").cast("int").alias("points"),
        F.col("d.label").alias("label"),
    )


def _join_phrases(phrases: F.Column) -> F.Column:
    n = F.size(phrases)
    head = F.array_join(F.slice(phrases, 1, F.greatest(n - 1, F.lit(1))), ", ")
    last = F.element_at(phrases, -1)
    return (
        F.when(n == 1, F.element_at(phrases, 1))
        .when(n == 2, F.concat(F.element_at(phrases, 1), F.lit(" and "), F.element_at(phrases, 2)))
        .otherwise(F.concat(head, F.lit(", and "), last))
    )


def summary_text() -> F.Column:
    """One sentence on why a claim has its tier, from the drivers and the tier."""
    phrase_map = F.create_map(
        *[x for k, v in policy.SUMMARY_PHRASES.items() for x in (F.lit(k), F.lit(v))]
    )
    first4 = F.slice(F.col("_drivers"), 1, 4)
    phrases = F.array_distinct(F.transform(first4, lambda d: F.element_at(phrase_map, d["category"])))
    sentence = F.concat(
        F.lit("This claim is "),
        F.col("priority_tier"),
        F.lit(" priority because it combines "),
        _join_phrases(phrases),
        F.lit("."),
    )
    return F.when(F.size("_drivers") == 0, F.lit(policy.SUMMARY_NONE)).otherwise(sentence)


def priority_summaries(w: Warehouse) -> DataFrame:
    return with_drivers(w).select("claim_id", "priority_tier", summary_text().alias("summary"))


def next_action_code(
    appeal_status: str = "_appeal_status", status: str = "claim_status"
) -> F.Column:
    codes = [c for c, _ in policy.NEXT_ACTIONS]
    is_open = F.col("is_open")
    age = F.col("claim_age_days")
    return (
        F.when(F.col(appeal_status) == policy.NOT_APPEALED, F.lit(codes[0]))
        .when(F.col(appeal_status) == policy.APPEAL_SUBMITTED, F.lit(codes[1]))
        .when(F.col(status) == "Partially Paid", F.lit(codes[2]))
        .when(is_open & (age > 90), F.lit(codes[3]))
        .when(is_open & (age > 60), F.lit(codes[4]))
        .when(is_open, F.lit(codes[5]))
        .otherwise(F.lit(codes[6]))
    )


def next_best_action(w: Warehouse) -> DataFrame:
    advice_map = F.create_map(*[x for c, a in policy.NEXT_ACTIONS for x in (F.lit(c), F.lit(a))])
    rows = claims_with_denial(w).select("claim_id", "_appeal_status", "claim_status", "is_open", "claim_age_days")
    coded = rows.withColumn("action_code", next_action_code())
    return coded.select(
        "claim_id", "action_code", F.element_at(advice_map, F.col("action_code")).alias("advice")
    )


def top_open_task(w: Warehouse) -> DataFrame:
    """The most urgent active task of each claim: lowest priority rank, then task_id."""

    def build():
        active = w.tasks.where(C.is_active_task())
        best = active.groupBy("claim_id").agg(
            F.min(
                F.struct(
                    C.priority_rank("priority").alias("r"),
                    F.col("task_id"),
                    F.col("task_type"),
                    F.col("priority"),
                )
            ).alias("_t")
        )
        return best.select(
            "claim_id",
            F.col("_t.task_id").alias("task_id"),
            F.col("_t.task_type").alias("action_needed"),
            F.col("_t.priority").alias("task_priority"),
        )

    return w.memo("top_open_task", build)


CLAIMS_VIEW_COLUMNS = (
    "claim_id",
    "payer_name",
    "facility_name",
    "provider_name",
    "service_line_name",
    "claim_status",
    "date_of_service",
    "claim_submission_date",
    "claim_age_days",
    "aging_bucket",
    "billed_amount",
    "allowed_amount",
    "paid_amount",
    "outstanding_amount",
    "is_open",
    "is_denied",
    "denial_id",
    "denial_code",
    "denial_category",
    "denial_date",
    "denied_amount",
    "appeal_status",
    "recovered_amount",
    "action_needed",
    "task_priority",
)


def with_names(w: Warehouse, rows: DataFrame) -> DataFrame:
    """Claim rows with the names of payer, facility, provider and service line, top open task and bucket.

    ``is_listed`` tells whether all four exist; the claims view leaves out claims without one of them.
    """
    found = []
    for table, key, name in (
        (w.payers, "payer_id", "payer_name"),
        (w.facilities, "facility_id", "facility_name"),
        (w.providers, "provider_id", "provider_name"),
        (w.service_lines, "service_line_id", "service_line_name"),
    ):
        found.append(f"_has_{key}")
        rows = rows.join(table.select(key, name, F.lit(True).alias(found[-1])), key, "left")
    rows = rows.withColumn("is_listed", F.expr(" and ".join(f"{flag} is not null" for flag in found)))
    if w.tasks is not None:
        rows = rows.join(top_open_task(w).drop("task_id"), "claim_id", "left")
    else:
        none = F.lit(None).cast("string")
        rows = rows.withColumns({"action_needed": none, "task_priority": none})
    return rows.withColumn("aging_bucket", C.aging_bucket("claim_age_days")).drop(*found)


def _denial_names(rows: DataFrame) -> DataFrame:
    """The denial columns under the names that reports show."""
    return rows.withColumns(
        {
            "denial_code": F.col("_code"),
            "denial_category": F.col("_category"),
            "denial_date": F.col("_denial_date"),
            "denied_amount": F.col("_denied"),
            "appeal_status": F.col("_appeal_status"),
            "recovered_amount": F.col("_recovered"),
        }
    )


def claims_view(w: Warehouse) -> DataFrame:
    """Claims with payer, facility, provider, service line, denial, top task and bucket."""
    listed = _denial_names(with_names(w, claims_with_denial(w)).where("is_listed"))
    return listed.join(w.denials.select("claim_id", "denial_id"), "claim_id", "left").select(*CLAIMS_VIEW_COLUMNS)


def scored_view(w: Warehouse) -> DataFrame:
    """One row per claim with all that the queue, the detail records and the scored reports show."""

    def build():
        rows = with_names(w, with_drivers(w)).withColumns(
            {"top_driver": F.get("_drivers", F.lit(0))["label"], "summary": summary_text()}
        )
        return _denial_names(rows)

    return w.memo("scored_view", build)


def use_scored_view(w: Warehouse, stored: DataFrame) -> Warehouse:
    """A warehouse over the same feeds whose scored reports read the stored rows of ``scored_view``."""
    return w.with_derived(
        claims_with_denial=stored.select(*claims_with_denial(w).columns),
        scored_claims=stored,
        with_drivers=stored,
        scored_view=stored,
    )


# Reference SQL (DuckDB), over the warehouse CTEs of claimflow.operators.derive.

SCORED_CTE_SQL = """
si AS (
    SELECT c.*, d.denied_amount AS d_amount, d.recovered_amount AS d_recovered, d.appeal_status AS d_status,
        d.denial_date AS d_date, r.denial_category AS d_category, pr.n AS payer_n, pr.dn AS payer_dn
    FROM wc c LEFT JOIN denial_facts d ON c.claim_id = d.claim_id
    LEFT JOIN denial_reasons r ON d.denial_reason_id = r.denial_reason_id
    LEFT JOIN (SELECT payer_id, count(*) AS n, count(*) FILTER (WHERE is_denied) AS dn FROM wc GROUP BY payer_id) pr
        ON c.payer_id = pr.payer_id),
pts AS (
    SELECT *,
        CASE WHEN is_denied AND coalesce(d_amount, 0) > 5000 THEN 30
             WHEN is_denied AND coalesce(d_amount, 0) >= 2500 THEN 20 ELSE 0 END AS p1,
        CASE WHEN outstanding_amount > 1000 AND claim_age_days > 90 THEN 25
             WHEN outstanding_amount > 1000 AND claim_age_days > 60 THEN 18
             WHEN outstanding_amount > 1000 AND claim_age_days > 30 THEN 10 ELSE 0 END AS p2,
        CASE WHEN payer_dn * 100 > 20 * payer_n THEN 15 WHEN payer_dn * 100 >= 15 * payer_n THEN 10 ELSE 0 END AS p3,
        CASE WHEN is_denied AND d_status = 'Not Appealed' AND d_date IS NOT NULL
                  AND date_diff('day', d_date, DATE '{as_of}') > 20 THEN 20
             WHEN is_denied AND d_status = 'Not Appealed' AND d_date IS NOT NULL
                  AND date_diff('day', d_date, DATE '{as_of}') >= 10 THEN 15 ELSE 0 END AS p4,
        CASE WHEN NOT is_denied THEN 0
             WHEN d_category = 'Timely filing' THEN 15 WHEN d_category = 'Medical necessity' THEN 12
             WHEN d_category = 'Prior authorization required' THEN 10
             WHEN d_category IN ('Missing documentation', 'Eligibility issue') THEN 8
             WHEN d_category = 'Coding issue' THEN 6 ELSE 0 END AS p5,
        CASE WHEN outstanding_amount > 10000 THEN 15 WHEN outstanding_amount >= 5000 THEN 10
             WHEN outstanding_amount >= 1000 THEN 5 ELSE 0 END AS p6
    FROM si),
scored AS (
    SELECT *, p1 + p2 + p3 + p4 + p5 + p6 AS raw_points, least(p1 + p2 + p3 + p4 + p5 + p6, 100) AS score,
        CASE WHEN least(p1 + p2 + p3 + p4 + p5 + p6, 100) >= 80 THEN 'Critical'
             WHEN least(p1 + p2 + p3 + p4 + p5 + p6, 100) >= 60 THEN 'High'
             WHEN least(p1 + p2 + p3 + p4 + p5 + p6, 100) >= 40 THEN 'Medium'
             WHEN least(p1 + p2 + p3 + p4 + p5 + p6, 100) >= 1 THEN 'Low' ELSE 'Monitor' END AS tier
    FROM pts),
drv AS (
    SELECT claim_id, is_open, category, points, label, k,
        row_number() OVER (PARTITION BY claim_id ORDER BY points DESC, k) AS position
    FROM (
        SELECT claim_id, is_open, 1 AS k, 'high_value_denial' AS category, p1 AS points,
            CASE WHEN p1 = 30 THEN 'High-value denial above $5,000' ELSE 'Denial between $2,500 and $5,000' END
                AS label FROM scored
        UNION ALL SELECT claim_id, is_open, 2, 'aging', p2,
            CASE WHEN p2 = 25 THEN 'Aged over 90 days with an open balance'
                 WHEN p2 = 18 THEN 'Aged 61-90 days with an open balance'
                 ELSE 'Aged 31-60 days with an open balance' END FROM scored
        UNION ALL SELECT claim_id, is_open, 3, 'payer_risk', p3,
            CASE WHEN p3 = 15 THEN 'Payer denial rate above 20%' ELSE 'Payer denial rate 15%-20%' END FROM scored
        UNION ALL SELECT claim_id, is_open, 4, 'appeal_urgency', p4,
            CASE WHEN p4 = 20 THEN 'Appeal window at risk — denied 20+ days, no appeal filed'
                 ELSE 'Appeal deadline approaching — no appeal filed yet' END FROM scored
        UNION ALL SELECT claim_id, is_open, 5, 'denial_category', p5, d_category || ' denial' FROM scored
        UNION ALL SELECT claim_id, is_open, 6, 'exposure', p6,
            CASE WHEN p6 = 15 THEN 'Open exposure above $10,000' WHEN p6 = 10 THEN 'Open exposure $5,000-$10,000'
                 ELSE 'Open exposure $1,000-$5,000' END FROM scored) x
    WHERE points > 0)
"""

PRIORITY_SCORES_SQL = """
WITH {scored}
SELECT s.claim_id, CAST(raw_points AS INTEGER) AS raw_points, CAST(score AS INTEGER) AS priority_score,
    tier AS priority_tier, d.category AS top_driver_category
FROM scored s LEFT JOIN drv d ON s.claim_id = d.claim_id AND d.position = 1
""".replace("{scored}", SCORED_CTE_SQL.strip())

PRIORITY_DRIVERS_SQL = """
WITH {scored}
SELECT claim_id, CAST(position AS INTEGER) AS position, category, CAST(points AS INTEGER) AS points, label FROM drv
""".replace("{scored}", SCORED_CTE_SQL.strip())

SUMMARY_CTES_SQL = """
ph AS (
    SELECT claim_id, list(CASE category
            WHEN 'high_value_denial' THEN 'a high denied dollar amount'
            WHEN 'aging' THEN 'aging accounts receivable'
            WHEN 'payer_risk' THEN 'an elevated payer denial rate'
            WHEN 'appeal_urgency' THEN 'appeal-deadline urgency'
            WHEN 'denial_category' THEN 'a recoverable denial reason'
            ELSE 'significant open financial exposure' END ORDER BY position) AS p
    FROM drv WHERE position <= 4 GROUP BY claim_id),
summ AS (
    SELECT s.claim_id, s.tier AS priority_tier,
        CASE WHEN ph.p IS NULL THEN 'No active risk factors — this claim is resolved or within normal timelines.'
             ELSE 'This claim is ' || s.tier || ' priority because it combines ' ||
                  CASE len(ph.p) WHEN 1 THEN ph.p[1]
                                 WHEN 2 THEN ph.p[1] || ' and ' || ph.p[2]
                                 ELSE array_to_string(ph.p[1:len(ph.p) - 1], ', ') || ', and ' || ph.p[len(ph.p)] END
                  || '.' END AS summary
    FROM scored s LEFT JOIN ph ON s.claim_id = ph.claim_id)
"""

PRIORITY_SUMMARIES_SQL = "WITH " + SCORED_CTE_SQL.strip() + ",\n" + SUMMARY_CTES_SQL.strip() + "\nSELECT * FROM summ"

NEXT_BEST_ACTION_SQL = """
WITH a AS (
    SELECT c.claim_id,
        CASE WHEN d.appeal_status = 'Not Appealed' THEN 'not_appealed'
             WHEN d.appeal_status = 'Appeal Submitted' THEN 'appeal_pending'
             WHEN c.claim_status = 'Partially Paid' THEN 'partially_paid'
             WHEN c.is_open AND c.claim_age_days > 90 THEN 'escalate'
             WHEN c.is_open AND c.claim_age_days > 60 THEN 'check_status'
             WHEN c.is_open THEN 'monitor' ELSE 'resolved' END AS action_code
    FROM wc c LEFT JOIN denial_facts d ON c.claim_id = d.claim_id)
SELECT claim_id, action_code,
    CASE action_code
        WHEN 'not_appealed' THEN 'File an appeal immediately — no appeal is on record and payer appeal windows are typically 30–90 days from the denial date.'
        WHEN 'appeal_pending' THEN 'Appeal is pending — follow up with the payer on appeal status.'
        WHEN 'partially_paid' THEN 'Reconcile the partial payment against the allowed amount and bill the remaining balance or post the adjustment.'
        WHEN 'escalate' THEN 'Escalate with the payer — claim has aged past 90 days. Verify claim status telephonically or via the payer portal.'
        WHEN 'check_status' THEN 'Contact the payer for adjudication status before the claim ages further.'
        WHEN 'monitor' THEN 'Monitor — claim is within normal adjudication timelines.'
        ELSE 'No action needed — claim is resolved.' END AS advice
FROM a
"""

TOP_OPEN_TASK_SQL = """
SELECT claim_id, task_id, task_type AS action_needed, priority AS task_priority FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY
        CASE priority WHEN 'Urgent' THEN 0 WHEN 'High' THEN 1 WHEN 'Medium' THEN 2 WHEN 'Low' THEN 3 ELSE 4 END,
        task_id) AS rn
    FROM followup_tasks WHERE status IN ('Open', 'In Progress')) WHERE rn = 1
"""

CLAIMS_VIEW_CTE_SQL = """
tot AS ({top}),
cv AS (
    SELECT c.claim_id, p.payer_name, f.facility_name, pr.provider_name, sl.service_line_name, c.claim_status,
        c.date_of_service, c.claim_submission_date, c.claim_age_days,
        CASE WHEN c.claim_age_days <= 30 THEN '0-30' WHEN c.claim_age_days <= 60 THEN '31-60'
             WHEN c.claim_age_days <= 90 THEN '61-90' WHEN c.claim_age_days IS NOT NULL THEN '90+' END
            AS aging_bucket,
        c.billed_amount, c.allowed_amount, c.paid_amount, c.outstanding_amount, c.is_open, c.is_denied,
        d.denial_id, r.denial_code, r.denial_category, d.denial_date, d.denied_amount, d.appeal_status,
        d.recovered_amount, t.action_needed, t.task_priority
    FROM wc c JOIN payers p ON c.payer_id = p.payer_id JOIN facilities f ON c.facility_id = f.facility_id
    JOIN directory pr ON c.provider_id = pr.provider_id JOIN service_lines sl ON c.service_line_id = sl.service_line_id
    LEFT JOIN denial_records d ON c.claim_id = d.claim_id
    LEFT JOIN denial_reasons r ON d.denial_reason_id = r.denial_reason_id
    LEFT JOIN tot t ON c.claim_id = t.claim_id)
""".replace("{top}", TOP_OPEN_TASK_SQL.strip())

CLAIMS_VIEW_SQL = "WITH " + CLAIMS_VIEW_CTE_SQL.strip() + "\nSELECT * FROM cv"
