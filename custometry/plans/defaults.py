"""Default dates, product families and other run parameters for the jobs."""

from datetime import date

AS_OF = date(2026, 6, 1)

FREEZE_DATE = date(2024, 1, 1)
EVAL_END = date(2026, 1, 1)
LATEST_FREEZE_DATE = date(2026, 1, 1)
# The newest product had too few buyers at FREEZE_DATE, so its training cutoff is a year later.
NEW_PRODUCT_FREEZE_DATE = date(2025, 1, 1)

FLAGSHIP = "flagship"
NEW_PRODUCT = "municipal"
RENAMED_PRODUCT = "corporate"
MODELLED_FAMILIES = (FLAGSHIP, NEW_PRODUCT, RENAMED_PRODUCT)
ALL_FAMILIES = (
    *MODELLED_FAMILIES,
    "journals",
    "academy",
    "forms",
    "payroll",
    "archive",
    "support",
)

USAGE_START = date(2025, 12, 1)
REPORT_WEEK = date(2026, 5, 25)
# The weekly report includes events received by this hour on Monday.
REPORT_HOUR = 6
PILOT_START = date(2026, 3, 1)
PRICE_BOUNDARY = date(2026, 3, 18)

LEDGER_START = date(2024, 1, 1)
LOAD_FROM = date(2024, 1, 1)

CLUSTER_SEED = 7
