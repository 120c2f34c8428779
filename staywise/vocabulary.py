"""Business constants and defaults shared across the analyses."""

from datetime import date

# Reporting date used when a run does not specify one.
DEFAULT_AS_OF = date(2025, 3, 31)

# Onboarding event types, in funnel order.
ONBOARDING_STAGES = (
    "signup",
    "first_login",
    "workspace_created",
    "first_project",
    "invited_teammate",
)

# Event type of the feature being analysed for its relationship with churn.
KEY_FEATURE = "feature_x_used"

# Engagement labels, from least to most engaged.
SEGMENTS = ("Low Engagement", "Medium Engagement", "High Engagement")

# Labels for months with and without anomalous churn.
CHURN_ALERT = "High Churn Alert"
CHURN_NORMAL = "Normal"

# Values that identify an active subscription and the free tier.
ACTIVE_STATUS = "active"
FREE_TIER = "free"

# Sessions lasting 24 hours or more are treated as logging errors.
MAX_SESSION_SECONDS = 86_400

# Column names of the quartiles in duration reports.
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
