"""Work rules, follow-up task generation, payer alerts and task reports.

A rule is a function of the warehouse that returns candidate tasks
``(claim_id, task_type, priority, assigned_team, reason)``; callers can pass
their own rules to ``followup_task_generation``. Thresholds are strict.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow import policy
from claimflow.functions import columns as C
from claimflow.functions.keys import assign_business_keys
from claimflow.operators.derive import sql_pct as _pct
from claimflow.plans.warehouse import Warehouse

TASK_COLUMNS = ("claim_id", "task_type", "priority", "assigned_team", "reason")
Rule = Callable[[Warehouse], DataFrame]


def _open_with_denial(w: Warehouse) -> DataFrame:
    return w.denied_claims.where(F.col("is_open"))


def _task(type_, priority, team, reason) -> list:
    def lit(v):
        return v if isinstance(v, F.Column) else F.lit(v)

    return [
        F.col("claim_id"),
        lit(type_).alias("task_type"),
        lit(priority).alias("priority"),
        lit(team).alias("assigned_team"),
        lit(reason).alias("reason"),
    ]


def _template(text: str, **parts: F.Column) -> F.Column:
    """Fill {name} slots of a fixed text with column values."""
    pieces = []
    rest = text
    while "{" in rest:
        head, tail = rest.split("{", 1)
        name, rest = tail.split("}", 1)
        pieces.extend([F.lit(head), parts[name]])
    pieces.append(F.lit(rest))
    return F.concat(*pieces)


def rule_high_value_denial(w: Warehouse, threshold: float = policy.RULE1_DENIED_THRESHOLD) -> DataFrame:
    rows = _open_with_denial(w).where(F.col("denied_amount") > C.dec_lit(threshold))
    task_type, priority, team = policy.RULE1_TASK
    reason = _template(policy.RULE1_REASON, amount=C.money_text("denied_amount"))
    return rows.select(*_task(task_type, priority, team, reason))


def rule_aging_ar(w: Warehouse) -> DataFrame:
    rows = w.claims.where(
        F.col("is_open")
        & (F.col("outstanding_amount") > policy.RULE2_OUTSTANDING_THRESHOLD)
        & (F.col("claim_age_days") > policy.RULE2_AGE_DAYS)
    )
    priority = F.when(F.col("claim_age_days") > policy.RULE2_HIGH_AGE_DAYS, F.lit("High")).otherwise(
        F.lit("Medium")
    )
    reason = _template(
        policy.RULE2_REASON,
        amount=C.money_text("outstanding_amount"),
        days=F.col("claim_age_days").cast("string"),
    )
    return rows.select(*_task(policy.RULE2_TASK, priority, policy.RULE2_TEAM, reason))


def rule_missing_documentation(w: Warehouse) -> DataFrame:
    reasons = w.denial_reasons.where(F.col("denial_category") == policy.RULE3_CATEGORY).select(
        "denial_reason_id"
    )
    rows = _open_with_denial(w).join(reasons, "denial_reason_id", "left_semi")
    task_type, priority, team = policy.RULE3_TASK
    return rows.select(*_task(task_type, priority, team, policy.RULE3_REASON))


def rule_appeal_deadline(w: Warehouse, days: int = policy.RULE5_DAYS) -> DataFrame:
    since = C.days_between(C.date_lit(w.as_of), "denial_date")
    rows = _open_with_denial(w).where(
        (F.col("appeal_status") == policy.NOT_APPEALED) & (since > days)
    )
    task_type, priority, team = policy.RULE5_TASK
    reason = _template(policy.RULE5_REASON, days=since.cast("string"))
    return rows.select(*_task(task_type, priority, team, reason))


DEFAULT_RULES: tuple[Rule, ...] = (
    rule_high_value_denial,
    rule_aging_ar,
    rule_missing_documentation,
    rule_appeal_deadline,
)

FOLLOWUP_COLUMNS = (
    "task_id",
    "claim_id",
    "task_type",
    "priority",
    "assigned_team",
    "created_date",
    "due_date",
    "status",
    "closed_date",
    "reason",
)


def _due_days(priority: F.Column) -> F.Column:
    expr = None
    for name, days in policy.DUE_DAYS.items():
        expr = F.when(priority == name, F.lit(days)) if expr is None else expr.when(priority == name, F.lit(days))
    return expr


def followup_task_generation(
    w: Warehouse,
    rules: Sequence[Rule] = DEFAULT_RULES,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Existing tasks unchanged, plus a new Open task for each new (claim, type)."""
    if existing is None:
        existing = w.tasks
    candidates = reduce(
        DataFrame.unionByName, [rule(w).select(*TASK_COLUMNS) for rule in rules]
    ).dropDuplicates(["claim_id", "task_type"])
    if existing is not None:
        existing = existing.select(*FOLLOWUP_COLUMNS)
        candidates = candidates.join(
            existing.select("claim_id", "task_type"), ["claim_id", "task_type"], "left_anti"
        )
        last = existing.agg(
            F.coalesce(
                F.max(F.regexp_extract("task_id", r"(\d+)$", 1).try_cast("long")), F.lit(0)
            ).alias("_last")
        )
    else:
        last = w.spark.range(1).select(F.lit(0).cast("long").alias("_last"))
    ranked = C.combine_rows(
        candidates.withColumn("_prank", C.priority_rank("priority")), last
    )
    numbered = assign_business_keys(
        ranked,
        "task_id",
        "TSK-",
        6,
        ["_prank", "claim_id", "task_type"],
        start_after=F.col("_last"),
    )
    created = C.date_lit(w.as_of)
    new_tasks = numbered.select(
        "task_id",
        "claim_id",
        "task_type",
        "priority",
        "assigned_team",
        created.alias("created_date"),
        F.date_add(created, _due_days(F.col("priority"))).alias("due_date"),
        F.lit("Open").alias("status"),
        F.lit(None).cast("date").alias("closed_date"),
        "reason",
    )
    if existing is None:
        return new_tasks
    return existing.unionByName(new_tasks)


ALERT_COLUMNS = (
    "alert_id",
    "alert_date",
    "alert_type",
    "payer_id",
    "payer_name",
    "payer_type",
    "total_claims",
    "denied_claims",
    "denial_rate_pct",
    "threshold_pct",
    "denied_outstanding_amount",
    "recommended_action",
)


ALERT_SCHEMA = (
    "alert_id string, alert_date date, alert_type string, payer_id int, payer_name string, payer_type string, "
    "total_claims bigint, denied_claims bigint, denial_rate_pct double, threshold_pct double, "
    "denied_outstanding_amount decimal(22,2), recommended_action string"
)


def payer_alert_generation(w: Warehouse, threshold: float = policy.RULE4_DENIAL_RATE) -> DataFrame:
    """Rule 4: one alert per payer whose denial rate is strictly above the threshold."""
    counts = w.claims.groupBy("payer_id").agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.count_if(F.col("is_denied")).alias("denied_claims"),
        F.sum(F.when(F.col("is_denied"), F.col("outstanding_amount"))).alias("_denied_outstanding"),
    )
    flagged = counts.where(
        F.col("denied_claims").cast("decimal(38,10)")
        > C.dec_lit(threshold) * F.col("total_claims").cast("decimal(38,10)")
    ).join(w.payers.select("payer_id", "payer_name", "payer_type"), "payer_id", "left")
    numbered = assign_business_keys(
        flagged,
        "alert_id",
        "ALT-",
        4,
        [(F.col("denied_claims") / F.col("total_claims")).desc(), F.col("payer_id")],
    )
    return numbered.select(
        "alert_id",
        C.date_lit(w.as_of).alias("alert_date"),
        F.lit(policy.ALERT_TYPE).alias("alert_type"),
        "payer_id",
        "payer_name",
        "payer_type",
        "total_claims",
        "denied_claims",
        C.pct("denied_claims", "total_claims").alias("denial_rate_pct"),
        F.lit(float(threshold) * 100).alias("threshold_pct"),
        F.coalesce(F.col("_denied_outstanding"), F.lit(0)).cast("decimal(22,2)").alias(
            "denied_outstanding_amount"
        ),
        F.lit(policy.ALERT_ACTION).alias("recommended_action"),
    )


def task_worklist(
    w: Warehouse,
    status: str | None = None,
    priority: str | None = None,
    team: str | None = None,
    overdue_only: bool = False,
    limit: int = 100,
    offset: int = 0,
) -> DataFrame:
    limit = C.page_limit(limit, policy.MAX_LIST_PAGE)
    offset = max(0, int(offset))
    tasks = w.tasks.withColumn("is_overdue", C.is_overdue_task(w.as_of))
    if status:
        tasks = tasks.where(F.col("status") == status)
    if priority:
        tasks = tasks.where(F.col("priority") == priority)
    if team:
        tasks = tasks.where(F.col("assigned_team") == team)
    if overdue_only:
        tasks = tasks.where(F.col("is_overdue"))
    rows = tasks.join(
        w.claims.select("claim_id", "payer_id", "outstanding_amount"), "claim_id", "left"
    ).join(w.payers.select("payer_id", "payer_name"), "payer_id", "left")
    order = [C.priority_rank("priority"), F.col("due_date").asc_nulls_last(), F.col("task_id")]
    total = rows.agg(F.count(F.lit(1)).alias("total_matching"))
    page = rows.orderBy(*order).offset(offset).limit(limit).select(
        "task_id",
        "claim_id",
        "task_type",
        "priority",
        "assigned_team",
        "due_date",
        "status",
        "payer_name",
        "outstanding_amount",
        "is_overdue",
    )
    return C.combine_rows(page, total).orderBy(*order)


def task_summary(w: Warehouse) -> DataFrame:
    close_days = F.when(
        (F.col("status") == "Completed") & F.col("closed_date").isNotNull(),
        C.days_between("closed_date", "created_date"),
    )
    agg = w.tasks.agg(
        F.count_if(F.col("status") == "Open").alias("open_tasks"),
        F.count_if(F.col("status") == "In Progress").alias("in_progress_tasks"),
        F.count_if(F.col("status") == "Completed").alias("completed_tasks"),
        F.count_if(C.is_overdue_task(w.as_of)).alias("overdue_tasks"),
        F.sum(close_days).alias("_days"),
        F.count(close_days).alias("_n"),
    )
    return agg.select(
        "open_tasks",
        "in_progress_tasks",
        "completed_tasks",
        "overdue_tasks",
        F.coalesce(C.mean_rounded("_days", "_n", 1), F.lit(0.0)).alias("avg_days_to_close"),
    )


def task_status_matrix(w: Warehouse) -> DataFrame:
    return w.tasks.groupBy("priority", "status").agg(F.count(F.lit(1)).alias("task_count"))


def team_performance(w: Warehouse) -> DataFrame:
    close_days = F.when(
        (F.col("status") == "Completed") & F.col("closed_date").isNotNull(),
        C.days_between("closed_date", "created_date"),
    )
    agg = w.tasks.groupBy("assigned_team").agg(
        *[
            F.count_if(F.col("status") == s).alias(f"{s.lower().replace(' ', '_')}_tasks")
            for s in policy.TASK_STATUSES
        ],
        F.count_if(C.is_overdue_task(w.as_of)).alias("overdue_tasks"),
        F.sum(close_days).alias("_days"),
        F.count(close_days).alias("_n"),
    )
    return agg.select(
        "assigned_team",
        "open_tasks",
        "in_progress_tasks",
        "completed_tasks",
        "cancelled_tasks",
        "overdue_tasks",
        C.mean_rounded("_days", "_n", 1).alias("avg_days_to_close"),
    )


# Reference SQL (DuckDB), over the warehouse CTEs of claimflow.operators.derive.

RULE_HIGH_VALUE_DENIAL_SQL = """
SELECT c.claim_id, 'Review high-value denied claim' AS task_type, 'High' AS priority,
    'Denials Team' AS assigned_team,
    'Rule 1 — denied amount $' || format('{:,.2f}', d.denied_amount) || ' exceeds $5,000 threshold' AS reason
FROM wc c JOIN denial_facts d ON c.claim_id = d.claim_id
WHERE c.is_open AND d.denied_amount > 5000
"""

RULE_AGING_AR_SQL = """
SELECT claim_id, 'Follow up on aging A/R claim' AS task_type,
    CASE WHEN claim_age_days > 90 THEN 'High' ELSE 'Medium' END AS priority, 'AR Follow-up Team' AS assigned_team,
    'Rule 2 — $' || format('{:,.2f}', outstanding_amount) || ' outstanding at ' || claim_age_days || ' days'
        AS reason
FROM wc WHERE is_open AND outstanding_amount > 1000 AND claim_age_days > 60
"""

RULE_MISSING_DOCUMENTATION_SQL = """
SELECT c.claim_id, 'Request missing documentation' AS task_type, 'Medium' AS priority,
    'Documentation Team' AS assigned_team, 'Rule 3 — denial category is Missing documentation' AS reason
FROM wc c JOIN denial_facts d ON c.claim_id = d.claim_id
JOIN denial_reasons r ON d.denial_reason_id = r.denial_reason_id
WHERE c.is_open AND r.denial_category = 'Missing documentation'
"""

RULE_APPEAL_DEADLINE_SQL = """
SELECT c.claim_id, 'Appeal deadline approaching' AS task_type, 'Urgent' AS priority,
    'Appeals Team' AS assigned_team,
    'Rule 5 — denied ' || date_diff('day', d.denial_date, DATE '{as_of}') || ' days ago with no appeal filed'
        AS reason
FROM wc c JOIN denial_facts d ON c.claim_id = d.claim_id
WHERE c.is_open AND d.appeal_status = 'Not Appealed' AND date_diff('day', d.denial_date, DATE '{as_of}') > 20
"""

PAYER_ALERT_GENERATION_SQL = f"""
WITH g AS (
    SELECT payer_id, count(*) AS total_claims, count(*) FILTER (WHERE is_denied) AS denied_claims,
        coalesce(sum(outstanding_amount) FILTER (WHERE is_denied), 0) AS denied_outstanding_amount
    FROM wc GROUP BY payer_id HAVING count(*) FILTER (WHERE is_denied) * 100 > 20 * count(*))
SELECT 'ALT-' || printf('%04d', row_number() OVER (ORDER BY g.denied_claims / g.total_claims DESC, g.payer_id))
        AS alert_id,
    DATE '{{as_of}}' AS alert_date, 'Payer denial rate above threshold' AS alert_type, g.payer_id, p.payer_name,
    p.payer_type, g.total_claims, g.denied_claims, {_pct("g.denied_claims", "g.total_claims")} AS denial_rate_pct,
    20.0 AS threshold_pct, g.denied_outstanding_amount,
    'Escalate to payer relations; schedule joint operating review' AS recommended_action
FROM g LEFT JOIN payers p ON g.payer_id = p.payer_id
"""

FOLLOWUP_TASK_GENERATION_SQL = """
WITH cand AS (
    {r1} UNION ALL {r2} UNION ALL {r3} UNION ALL {r5}),
fresh AS (
    SELECT c.* FROM cand c ANTI JOIN followup_tasks t ON c.claim_id = t.claim_id AND c.task_type = t.task_type),
last AS (SELECT coalesce(max(CAST(regexp_extract(task_id, '(\\d+)$', 1) AS BIGINT)), 0) AS n FROM followup_tasks),
numbered AS (
    SELECT *, row_number() OVER (ORDER BY CASE priority WHEN 'Urgent' THEN 0 WHEN 'High' THEN 1
                                      WHEN 'Medium' THEN 2 WHEN 'Low' THEN 3 ELSE 4 END, claim_id, task_type) AS rn
    FROM fresh)
SELECT task_id, claim_id, task_type, priority, assigned_team, created_date, due_date, status, closed_date, reason
FROM followup_tasks
UNION ALL
SELECT 'TSK-' || printf('%06d', rn + (SELECT n FROM last)) AS task_id, claim_id, task_type, priority, assigned_team,
    DATE '{as_of}' AS created_date,
    CAST(DATE '{as_of}' + CAST(CASE priority WHEN 'Urgent' THEN 2 WHEN 'High' THEN 5 WHEN 'Medium' THEN 10
                                         ELSE 15 END AS INTEGER) AS DATE) AS due_date,
    'Open' AS status, CAST(NULL AS DATE) AS closed_date, reason
FROM numbered
""".replace("{r1}", RULE_HIGH_VALUE_DENIAL_SQL.strip()).replace("{r2}", RULE_AGING_AR_SQL.strip()).replace(
    "{r3}", RULE_MISSING_DOCUMENTATION_SQL.strip()
).replace("{r5}", RULE_APPEAL_DEADLINE_SQL.strip())

TASK_WORKLIST_SQL = """
WITH m AS (
    SELECT t.task_id, t.claim_id, t.task_type, t.priority, t.assigned_team, t.due_date, t.status, p.payer_name,
        c.outstanding_amount, (t.status IN ('Open', 'In Progress') AND t.due_date < DATE '{as_of}') AS is_overdue
    FROM followup_tasks t LEFT JOIN wc c ON t.claim_id = c.claim_id LEFT JOIN payers p ON c.payer_id = p.payer_id)
SELECT *, (SELECT count(*) FROM m) AS total_matching FROM m
ORDER BY CASE priority WHEN 'Urgent' THEN 0 WHEN 'High' THEN 1 WHEN 'Medium' THEN 2 WHEN 'Low' THEN 3 ELSE 4 END,
    due_date NULLS LAST, task_id
LIMIT 100
"""

TASK_SUMMARY_SQL = f"""
SELECT count(*) FILTER (WHERE status = 'Open') AS open_tasks,
    count(*) FILTER (WHERE status = 'In Progress') AS in_progress_tasks,
    count(*) FILTER (WHERE status = 'Completed') AS completed_tasks,
    count(*) FILTER (WHERE status IN ('Open', 'In Progress') AND due_date < DATE '{{as_of}}') AS overdue_tasks,
    coalesce({_pct("sum(date_diff('day', created_date, closed_date)) FILTER (WHERE status = 'Completed' AND closed_date IS NOT NULL)",
          "count(*) FILTER (WHERE status = 'Completed' AND closed_date IS NOT NULL)", places=1, factor=1)}, 0.0)
        AS avg_days_to_close
FROM followup_tasks
"""

TASK_STATUS_MATRIX_SQL = "SELECT priority, status, count(*) AS task_count FROM followup_tasks GROUP BY priority, status"

TEAM_PERFORMANCE_SQL = f"""
SELECT assigned_team, count(*) FILTER (WHERE status = 'Open') AS open_tasks,
    count(*) FILTER (WHERE status = 'In Progress') AS in_progress_tasks,
    count(*) FILTER (WHERE status = 'Completed') AS completed_tasks,
    count(*) FILTER (WHERE status = 'Cancelled') AS cancelled_tasks,
    count(*) FILTER (WHERE status IN ('Open', 'In Progress') AND due_date < DATE '{{as_of}}') AS overdue_tasks,
    {_pct("sum(date_diff('day', created_date, closed_date)) FILTER (WHERE status = 'Completed' AND closed_date IS NOT NULL)",
          "count(*) FILTER (WHERE status = 'Completed' AND closed_date IS NOT NULL)", places=1, factor=1)}
        AS avg_days_to_close
FROM followup_tasks GROUP BY assigned_team
"""
