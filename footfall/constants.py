"""Fixed vocabularies shared by the jobs.

These values define the domain: visitor segments, staffing levels, weekday
factors and model profiles. Jobs take them as default arguments so that a
deployment can override them.
"""

# Visitor segments: display name, short column name. Order is the report order.
SEGMENTS = [
    ("Recreatief NL", "rec_nl"),
    ("Recreatief Buitenland", "rec_foreign"),
    ("PO", "po"),
    ("VO", "vo"),
    ("Student", "student"),
    ("Extern", "extern"),
]
SEGMENT_COLUMNS = [c for _, c in SEGMENTS]
TOTAL_NAME = "Total"
TOTAL_COLUMN = "total_visitors"
# Display name -> column, the total included.
TARGETS = SEGMENTS + [(TOTAL_NAME, TOTAL_COLUMN)]
TARGET_COLUMNS = [c for _, c in TARGETS]

# Segment groups used by group-history features.
SEGMENT_GROUPS = {
    "recreational": ["rec_nl", "rec_foreign"],
    "educational": ["po", "vo", "student"],
}

# Staffing levels from closed to the largest crew, with their ordinal codes.
STAFFING_LEVELS = [
    ("Gesloten", 0),
    ("Gesloten maandag", 1),
    ("A min", 2),
    ("A", 3),
    ("B", 4),
    ("C", 5),
    ("D", 6),
]
OPEN_LEVEL_CODES = (2, 6)  # inclusive range of levels staffing models learn
UNKNOWN_LEVEL_CODE = -1  # cleaning default for a null or unrecognised level
FEATURE_LEVEL_DEFAULT = 3  # feature-building default for a null or unrecognised level
# Class labels of the staffing model and the probability column of each.
STAFFING_CLASSES = [("A min", "prob_a_min"), ("A", "prob_a"), ("B", "prob_b"), ("C", "prob_c"), ("D", "prob_d")]

# Weekday names, Monday first; the planning sheets use English or Dutch names.
WEEKDAYS_EN = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
WEEKEND_NAMES = ["saturday", "sunday", "zaterdag", "zondag"]

# Expected share of a month's visits by weekday, Monday first (not renormalised).
WEEKDAY_VISIT_FACTORS = [0.9, 0.95, 1.0, 1.05, 1.1, 1.25, 1.15]

# Monthly indicator file stems mapped to their indicator keys.
INDICATORS = {
    "hotel_guests": "H",
    "business_travel": "C",
    "theater_visits": "T",
    "museum_visits": "M",
    "venue_visits": "V",
}
# Dutch month headers of the monthly indicator sheets, January first.
MONTH_COLUMNS = ["jan", "feb", "mrt", "apr", "mei", "jun", "jul", "aug", "sep", "okt", "nov", "dec"]

# Countries whose public holidays drive foreign-visitor flags.
FOREIGN_COUNTRIES = ["DE", "BE", "FR", "IT", "GB"]
SCHOOL_REGIONS = ["north", "central", "south"]

DEFAULT_START = "2022-01-01"
DEFAULT_END = "2025-04-30"

# Confidence tiers of what-if forecasts per segment.
SEGMENT_TIERS = {
    "Recreatief NL": "high",
    "Recreatief Buitenland": "high",
    "Total": "high",
    "Student": "medium",
    "PO": "low",
    "VO": "low",
    "Extern": "very_low",
}

# Boosted-tree profiles per demand target: trees, learning rate, depth,
# row sample, column sample, minimum child weight.
DEMAND_MODEL_PROFILE = {
    "total_visitors": dict(trees=1000, rate=0.01, depth=7, row_sample=0.8, col_sample=0.8, min_child=3),
    "extern": dict(trees=1000, rate=0.005, depth=8, row_sample=0.8, col_sample=0.7, min_child=3),
    "vo": dict(trees=750, rate=0.008, depth=6, row_sample=0.85, col_sample=0.8, min_child=2),
    "student": dict(trees=750, rate=0.008, depth=6, row_sample=0.85, col_sample=0.8, min_child=2),
    "rec_nl": dict(trees=500, rate=0.01, depth=5, row_sample=0.8, col_sample=0.8, min_child=1),
    "rec_foreign": dict(trees=500, rate=0.01, depth=5, row_sample=0.8, col_sample=0.8, min_child=1),
    "po": dict(trees=500, rate=0.01, depth=5, row_sample=0.8, col_sample=0.8, min_child=1),
}
STAFFING_MODEL_PROFILE = dict(trees=200, rate=0.08, depth=3, row_sample=0.8, col_sample=0.7, min_child=5)
SEED = 42
