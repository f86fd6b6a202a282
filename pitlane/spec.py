"""Names and constants shared by every job.

The values here define the feature set: which lead columns are keys, which
are categoricals, the counter families and their windows, the event windows
and half-lives, and the model settings of the ranking ensemble.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Columns of a lead table that are never model features.
KEY_COLUMNS = ("lead_id", "user_id", "assignment_ts", "assignment_date", "target")

# Declared categorical lead columns; their gaps are filled with MISSING_TOKEN.
LEAD_CATEGORICALS = (
    "lead_source",
    "call_center",
    "region",
    "car_segment",
    "lead_channel",
    "user_tenure_bucket",
    "price_bucket",
)

# Lead scalars supplied with each lead, in stored order.
ASSIGNMENT_CONTEXT = ("assignment_hour", "assignment_weekday", "is_weekend")
LEAD_LONG_SCALARS = (
    "user_active_days_30d",
    "user_age_days",
    "prior_assignments_30d",
    "seller_inventory_count",
)
LEAD_DOUBLE_SCALARS = (
    "seller_response_rate_30d",
    "item_price_log",
    "car_age_years",
    "mileage_km_log",
)

# Counter bases, in column order; each has one column per window in COUNTER_WINDOWS.
COUNTER_BASES = (
    "item_views",
    "item_favorites",
    "detail_expands",
    "photo_swipes",
    "seller_page_views",
    "search_views",
    "query_refinements",
    "similar_item_clicks",
    "saved_search_matches",
    "user_contacts",
    "chat_opens",
    "call_clicks",
    "leadgen_prev_assigned",
    "leadgen_prev_answered",
    "leadgen_prev_positive",
    "active_days_auto",
)
COUNTER_WINDOWS = (1, 3, 7, 14, 30, 90)

# The first twelve bases are summed into the engagement total of a window.
ENGAGEMENT_BASES = COUNTER_BASES[:12]

# Short-to-long window pairs for shares and rate changes.
WINDOW_PAIRS = ((1, 7), (3, 14), (7, 30), (30, 90))

# Funnel ratios: name, numerator base, denominator base, in output order.
FUNNEL_RATIOS = (
    ("favorite_per_view", "item_favorites", "item_views"),
    ("detail_per_view", "detail_expands", "item_views"),
    ("contact_per_view", "user_contacts", "item_views"),
    ("chat_per_contact", "chat_opens", "user_contacts"),
    ("call_per_contact", "call_clicks", "user_contacts"),
    ("answered_per_assigned", "leadgen_prev_answered", "leadgen_prev_assigned"),
    ("positive_per_answered", "leadgen_prev_positive", "leadgen_prev_answered"),
    ("positive_per_assigned", "leadgen_prev_positive", "leadgen_prev_assigned"),
)

# Event windows: days for per-type counts, hours for fine counts, half-lives for decay.
EVENT_DAY_WINDOWS = (1, 3, 7, 14, 30)
EVENT_HOUR_WINDOWS = (1, 6, 12, 48, 120, 240, 504)
EVENT_HALF_LIVES = (6, 24, 72, 168, 336, 720)
RECENT_EVENTS = 5

# Fill tokens for text features.
MISSING_TOKEN = "__MISSING__"
NO_EVENT_TOKEN = "__NO_EVENT__"
NULL_SIDE_TEXT = "nan"

# Ensemble settings.
SEEDS = (42, 2026, 17)
SCORE_TRANSFORM = "mean within-day percentile rank"

# Backtest fold positions over the sorted distinct training days:
# (first validation index, index after the last one, or None for the end).
FOLD_POSITIONS = ((6, 9), (9, 12), (12, None))
HOLDOUT_FRACTION = 0.8


@dataclass(frozen=True)
class EventSpec:
    """Column roles of an event log and a lead table, with the feature windows."""

    key: str = "lead_id"
    cutoff: str = "assignment_ts"
    event_time: str = "event_ts"
    tiebreak: str = "event_id"
    event_type: str = "event_type"
    context: str = "ctx_seq"
    slot: str = "src_slot"
    price: str = "item_price_log"
    day_windows: tuple[int, ...] = EVENT_DAY_WINDOWS
    hour_windows: tuple[int, ...] = EVENT_HOUR_WINDOWS
    half_lives: tuple[int, ...] = EVENT_HALF_LIVES
    recent_events: int = RECENT_EVENTS
    # Type-context pairs, transitions between types, and type changes.
    combinations: bool = True
    # Width of the time buckets that split one lead's history across tasks
    # for order-dependent features (lags, positions).
    bucket_seconds: int = 3600


@dataclass(frozen=True)
class BoostingSpec:
    """Settings of one boosted-tree model of the ensemble."""

    max_iter: int = 1000
    step_size: float = 0.035
    max_depth: int = 7
    subsampling_rate: float = 0.8
    max_bins: int = 32
    seeds: tuple[int, ...] = SEEDS
    extra: dict = field(default_factory=dict)


DEFAULT_EVENT_SPEC = EventSpec()
# The shorter event block: summaries, the latest event, and the breakdowns by type and context.
BASIC_EVENT_SPEC = EventSpec(hour_windows=(), half_lives=(), recent_events=0, combinations=False)
