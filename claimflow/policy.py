"""Business constants: vocabularies, thresholds, point schedule and fixed text.

Every value a report or rule depends on lives here, so a change of policy is a
change of one constant, and Catalyst folds them into the plans as literals.
"""

from __future__ import annotations

import datetime as _dt

DEFAULT_AS_OF = _dt.date(2026, 6, 30)
DEFAULT_START = _dt.date(2025, 1, 1)

# The seven claim statuses, compared byte for byte.
CLAIM_STATUSES = (
    "Submitted",
    "Paid",
    "Denied",
    "Partially Paid",
    "Under Review",
    "Appealed",
    "Closed",
)
# Statuses that leave a claim open (still collectable).
OPEN_STATUSES = ("Submitted", "Under Review", "Denied", "Appealed", "Partially Paid")
# Statuses a clean claim may have.
CLEAN_STATUSES = ("Paid", "Closed")

# Aging buckets, youngest first, and their upper bounds in days.
AGING_BUCKETS = ("0-30", "31-60", "61-90", "90+")

# Appeal status and outcome vocabularies of a denial record.
NOT_APPEALED = "Not Appealed"
APPEAL_SUBMITTED = "Appeal Submitted"
APPEAL_RESOLVED = "Appeal Resolved"
OVERTURNED = "Overturned"
PARTIALLY_OVERTURNED = "Partially Overturned"
UPHELD = "Upheld"
WON_OUTCOMES = (OVERTURNED, PARTIALLY_OVERTURNED)

# Follow-up task vocabularies; the order of TASK_PRIORITIES is the priority rank.
TASK_PRIORITIES = ("Urgent", "High", "Medium", "Low")
TASK_STATUSES = ("Open", "In Progress", "Completed", "Cancelled")
ACTIVE_TASK_STATUSES = ("Open", "In Progress")
# Days from creation to due date for a new task, by priority.
DUE_DAYS = {"Urgent": 2, "High": 5, "Medium": 10, "Low": 15}

# Priority tiers, highest first, with the lowest score of each.
PRIORITY_TIERS = ("Critical", "High", "Medium", "Low", "Monitor")
TIER_FLOORS = (("Critical", 80), ("High", 60), ("Medium", 40), ("Low", 1))

HIGH_VALUE_BILLED = 10000

# Rule thresholds (strict comparisons).
RULE1_DENIED_THRESHOLD = 5000
RULE2_OUTSTANDING_THRESHOLD = 1000
RULE2_AGE_DAYS = 60
RULE2_HIGH_AGE_DAYS = 90
RULE3_CATEGORY = "Missing documentation"
RULE4_DENIAL_RATE = 0.20
RULE5_DAYS = 20

# Rule task text. The dash in every reason is U+2014.
RULE1_TASK = ("Review high-value denied claim", "High", "Denials Team")
RULE2_TASK = "Follow up on aging A/R claim"
RULE2_TEAM = "AR Follow-up Team"
RULE3_TASK = ("Request missing documentation", "Medium", "Documentation Team")
RULE5_TASK = ("Appeal deadline approaching", "Urgent", "Appeals Team")
RULE1_REASON = "Rule 1 — denied amount ${amount} exceeds $5,000 threshold"
RULE2_REASON = "Rule 2 — ${amount} outstanding at {days} days"
RULE3_REASON = "Rule 3 — denial category is Missing documentation"
RULE5_REASON = "Rule 5 — denied {days} days ago with no appeal filed"

# Payer alert text.
ALERT_TYPE = "Payer denial rate above threshold"
ALERT_ACTION = "Escalate to payer relations; schedule joint operating review"

# Points per denial category in the priority score; other categories give none.
CATEGORY_POINTS = {
    "Timely filing": 15,
    "Medical necessity": 12,
    "Prior authorization required": 10,
    "Missing documentation": 8,
    "Eligibility issue": 8,
    "Coding issue": 6,
}

# Score factors in their tie-break order.
FACTORS = (
    "high_value_denial",
    "aging",
    "payer_risk",
    "appeal_urgency",
    "denial_category",
    "exposure",
)

# Driver labels by factor and band (dashes in the appeal labels are U+2014).
LABEL_DENIAL_HIGH = "High-value denial above $5,000"
LABEL_DENIAL_MID = "Denial between $2,500 and $5,000"
LABEL_AGED_90 = "Aged over 90 days with an open balance"
LABEL_AGED_60 = "Aged 61-90 days with an open balance"
LABEL_AGED_30 = "Aged 31-60 days with an open balance"
LABEL_PAYER_HIGH = "Payer denial rate above 20%"
LABEL_PAYER_MID = "Payer denial rate 15%-20%"
LABEL_APPEAL_LATE = "Appeal window at risk — denied 20+ days, no appeal filed"
LABEL_APPEAL_SOON = "Appeal deadline approaching — no appeal filed yet"
LABEL_EXPOSURE_HIGH = "Open exposure above $10,000"
LABEL_EXPOSURE_MID = "Open exposure $5,000-$10,000"
LABEL_EXPOSURE_LOW = "Open exposure $1,000-$5,000"

# Phrases that explain a priority tier, by factor.
SUMMARY_PHRASES = {
    "high_value_denial": "a high denied dollar amount",
    "aging": "aging accounts receivable",
    "payer_risk": "an elevated payer denial rate",
    "appeal_urgency": "appeal-deadline urgency",
    "denial_category": "a recoverable denial reason",
    "exposure": "significant open financial exposure",
}
SUMMARY_NONE = "No active risk factors — this claim is resolved or within normal timelines."

# Next best action codes and advice, in rule order (U+2014 and U+2013 dashes).
NEXT_ACTIONS = (
    (
        "not_appealed",
        "File an appeal immediately — no appeal is on record and payer appeal windows "
        "are typically 30–90 days from the denial date.",
    ),
    ("appeal_pending", "Appeal is pending — follow up with the payer on appeal status."),
    (
        "partially_paid",
        "Reconcile the partial payment against the allowed amount and bill the remaining "
        "balance or post the adjustment.",
    ),
    (
        "escalate",
        "Escalate with the payer — claim has aged past 90 days. Verify claim status "
        "telephonically or via the payer portal.",
    ),
    ("check_status", "Contact the payer for adjudication status before the claim ages further."),
    ("monitor", "Monitor — claim is within normal adjudication timelines."),
    ("resolved", "No action needed — claim is resolved."),
)

# Payer risk weights: denial rate, payment lag, over-90 share.
RISK_WEIGHTS = (0.5, 0.3, 0.2)
DEFAULT_LAG_DAYS = 60


# Page bounds of the interactive lists.
MAX_QUEUE_PAGE = 500
MAX_LIST_PAGE = 1000
