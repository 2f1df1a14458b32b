"""Business rules held as data: reference values, bands and thresholds.

Every rule the marts apply is parameterised here so that a run can override
it without touching the job code.  Values that the published marts must agree
on are spelled out literally, in their natural order.
"""

from __future__ import annotations

import datetime as _dt

# Calendar year used to turn a birth year into an age.
AGE_REFERENCE_YEAR = 2026

# Inclusive age bands, (low, high, label); any other age, including NULL and
# under-18s, falls into AGE_FALLBACK_BAND.
AGE_BANDS = (
    (18, 24, "18-24"),
    (25, 34, "25-34"),
    (35, 44, "35-44"),
    (45, 59, "45-59"),
)
AGE_FALLBACK_BAND = "60+"

# Regulatory asset classes by days past due, (low, high, label); high None = open.
# A loan whose status is exactly LOAN_CLOSED_STATUS is classed CLOSED first.
LOAN_CLOSED_STATUS = "CLOSED"
DPD_CLASSES = (
    (0, 0, "STANDARD"),
    (1, 30, "SMA-0"),
    (31, 60, "SMA-1"),
    (61, 90, "SMA-2"),
    (91, None, "NPA"),
)
NPA_CLASS = "NPA"

# Relationship tiers: balance thresholds and the segment that is always platinum.
PLATINUM_BALANCE = 1_000_000
GOLD_BALANCE = 200_000
PLATINUM_SEGMENT = "WEALTH"
TIER_NO_ACCOUNT = "NO_ACCOUNT"
TIER_PLATINUM = "PLATINUM"
TIER_GOLD = "GOLD"
TIER_SILVER = "SILVER"

# Attention flag: worst days past due above this, any fraud, or KYC not verified.
ATTENTION_DPD = 90
KYC_VERIFIED = "VERIFIED"

# Exact-match status and type values the rules compare against (case-sensitive).
TXN_SUCCESS = "SUCCESS"
TXN_DEBIT = "DEBIT"
TXN_CREDIT = "CREDIT"
ACCOUNT_CLOSED = "CLOSED"
LOAN_ACTIVE = "ACTIVE"
CARD_ACTIVE = "ACTIVE"
FRAUD_LABEL_POSITIVE = 1

# Transaction statuses the feed is supposed to carry, for the quality profile.
CANONICAL_STATUSES = ("SUCCESS", "FAILED", "PENDING", "REVERSED")

# Channels after standardising, in the order of the per-customer pivot.
CANONICAL_CHANNELS = ("UPI", "POS", "ATM", "NETBANKING", "IMPS", "CARD_ONLINE", "BRANCH")

# Quarantine reasons, in priority order.
REASON_NEGATIVE_AMOUNT = "NEGATIVE_AMOUNT"
REASON_ORPHAN_ACCOUNT = "ORPHAN_ACCOUNT"

# Provenance tags written by the corrections upsert.
SOURCE_ORIGINAL = "ORIGINAL"
SOURCE_CORRECTION = "CORRECTION"

# Label for a blank merchant category and for a customer with no channel.
UNKNOWN_CATEGORY = "UNKNOWN"
NO_CHANNEL = "NONE"

# Delivery date as it appears in a landed feed path.
DELIVERY_DATE_PATTERN = r"dt=(\d{4}-\d{2}-\d{2})"

# Accepted transaction time text: date, space or T, time, optional fraction.
TXN_TS_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$"

# Channel whose totals the fraud roll-up reports next to the overall total.
FRAUD_TOTALS_CHANNEL = "UPI"

# Last day of the reporting period and the dormancy look-back.
PERIOD_END = _dt.date(2026, 3, 28)
DORMANCY_DAYS = 14
CARD_EXPIRY_AS_OF = "2026-03"

# Analytics thresholds.
SESSION_GAP_SECONDS = 30 * 60
BURST_WINDOW_SECONDS = 10 * 60
BURST_MIN_ROWS = 5
SHARED_DEVICE_MIN_ACCOUNTS = 3
FAN_IN_MIN_PAYERS = 10
OUTLIER_MIN_ROWS = 5
OUTLIER_Z = 3.0
HIGH_BURDEN_PCT = 50.0
TOP_CATEGORIES = 5
TOP_CITIES = 10
HEAVY_ACCOUNT_SHARE = 0.01

# Lower bounds of the amount bands of fraud reports.
DELAY_BANDS = (0, 1_000, 10_000, 100_000)

# Money passed on: hours after a credit, least amount, and percent of it sent on.
PASS_THROUGH_HOURS = 24
PASS_THROUGH_MIN = 10_000
PASS_THROUGH_PCT = (90, 110)

FORECAST_MONTHS = 12

# Graph ranking.
PAGERANK_DAMPING = 0.85
PAGERANK_TOLERANCE = 1e-10

