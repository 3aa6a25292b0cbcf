"""Business constants of the segment anomaly jobs.

All of them are defaults: every function takes them as parameters.
"""

from __future__ import annotations

import datetime as dt

# The ten categorical dimensions, in declared order.  Pairs are formed in
# this order (col_1 is always the dimension declared earlier).
DIMENSIONS: tuple[str, ...] = (
    "concat_type_order",
    "code_banque",
    "end_sales_context_sales_ch",
    "departement",
    "domaine_email",
    "logistics_delivery_mode",
    "delivery_point_id",
    "code_point_vente",
    "device_brand_label",
    "departement_livraison",
)

# The six dimensions that identify a series (a "segment"), in key order.
SERIES_KEYS: tuple[str, ...] = (
    "end_sales_context_sales_ch",
    "concat_type_order",
    "departement",
    "logistics_delivery_mode",
    "device_brand_label",
    "departement_livraison",
)

# A pair is kept when it has strictly fewer distinct value combinations.
CARDINALITY_LIMIT = 1000

# Number of best-covered series that are modelled.
TOP_SERIES = 200

# The modelled period, both ends inclusive (367 days).
PERIOD_START = dt.date(2025, 1, 1)
PERIOD_END = dt.date(2026, 1, 2)

# Preprocessing windows, in days.
ROLLING_DAYS = 15
SEASON_DAYS = 7

# Autoencoder windows: length and stride, in days.
WINDOW_DAYS = 5

# Autoencoder shape and training settings.
ENCODER_UNITS = 256
CHANNELS = 2
EPOCHS = 200
BATCH_SIZE = 50
LEARNING_RATE = 0.01

# Smallest divisor of the relative error (float64 machine epsilon).
MAPE_EPSILON = 2.220446049250313e-16

# Number of equal-width bins of the coverage histogram.
HISTOGRAM_BINS = 100


def period_days(start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> int:
    """Number of calendar days of an inclusive period."""
    return (end - start).days + 1
