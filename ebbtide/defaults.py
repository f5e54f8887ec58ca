"""Column names and default settings. Each setting can be overridden by a parameter where it is used."""

USER = "user_id"
LABEL = "churned"
SEED = 42

# Event types and marketing channels that get their own feature columns.
EVENT_TYPES = (
    "add_to_cart",
    "click",
    "logout",
    "page_view",
    "purchase",
    "review",
    "search",
    "signup",
)
CHANNELS = ("direct", "email", "organic", "paid_search", "referral", "social")

# Ordinal encoding of the subscription tiers. Any other tier is encoded as 0.
SUBSCRIPTION_CODES = {"free": 0, "basic": 1, "premium": 2}

# Input features for user segmentation.
SEGMENT_INPUTS = (
    "total_events",
    "avg_session_duration",
    "purchase_rate",
    "days_active",
    "avg_pages_per_session",
)
SEGMENTS = 5

# Label window: a user is labelled as churned if they leave within this many days of the snapshot.
LABEL_DAYS = 28

HOLDOUT_FRACTION = 0.2
FOLDS = 5
# Sentinel fold number for holdout users.
HOLDOUT = -1

# Risk tiers, and the inclusive upper bound on churn probability for every tier except the last.
RISK_TIER_NAMES = ("low", "medium", "high", "critical")
RISK_TIER_EDGES = (0.3, 0.6, 0.8)
