"""Clinical definitions shared by all jobs, as expressions over the source table columns."""

from datetime import timedelta
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.columns import (
    ColumnOrName,
    as_column,
    finite_or_null,
    null_as_false,
)
from wardlens.functions.times import DAY, count_full_periods

# Case-insensitive LIKE patterns for sepsis diagnosis titles, vital sign item categories and
# mechanical ventilation item labels.
SEPSIS_TITLE_PATTERNS = ("%sepsis%", "%septicemia%", "septic%")
VITAL_SIGN_CATEGORY = "%vital signs%"
VENTILATION_LABEL = "vent%"

# Maximum gap between ventilator chart events that still counts as continuous ventilation.
VENTILATION_GAP = timedelta(hours=14)

# A chart event stored more than this long after its observation time is late-arriving.
LATE_THRESHOLD = timedelta(hours=24)

# Exclusive plausibility bounds that apply to all vital signs.
PLAUSIBLE_RANGE = (0, 1000)

# Exact labels of the items that jobs look up by name. Several items may share a label.
HEART_RATE = "Heart Rate"
SYSTOLIC_PRESSURE = "Systolic Pressure"
MEAN_PRESSURE = "Mean Arterial Pressure"
BREATHING_RATE = "Breathing Rate"
OXYGEN_SATURATION = "Oxygen Saturation"


class VitalSign(NamedTuple):
    """A vital sign's label, valid range and typical value. Out-of-range values are entry errors."""

    label: str
    lowest: float
    highest: float
    typical: float


VITAL_SIGNS = {
    "heart_rate": VitalSign(HEART_RATE, 20, 250, 85),
    "systolic_pressure": VitalSign(SYSTOLIC_PRESSURE, 40, 280, 120),
    "mean_pressure": VitalSign(MEAN_PRESSURE, 20, 200, 80),
    "breathing_rate": VitalSign(BREATHING_RATE, 3, 70, 19),
    "oxygen_saturation": VitalSign(OXYGEN_SATURATION, 50, 100, 96),
}


def is_sepsis() -> Column:
    title = F.col("long_title")
    return null_as_false(
        reduce(or_, (title.ilike(pattern) for pattern in SEPSIS_TITLE_PATTERNS))
    )


def is_vital_sign() -> Column:
    return F.col("category").ilike(VITAL_SIGN_CATEGORY)


def is_ventilation() -> Column:
    return F.col("label").ilike(VENTILATION_LABEL)


def is_late(threshold: timedelta = LATE_THRESHOLD) -> Column:
    """Return true if the delay from observation to storage exceeds ``threshold`` or is unknown."""
    return ~null_as_false(F.col("storetime") <= F.col("charttime") + F.lit(threshold))


def diagnosis_key() -> Column:
    """Build a ``version:code`` key, since a code alone is ambiguous across ICD versions."""
    return F.concat_ws(":", F.col("icd_version").cast("string"), "icd_code")


def has_multiple_codes() -> Column:
    """Return an aggregate that checks for multiple distinct ICD codes, ignoring version."""
    return F.min("icd_code") < F.max("icd_code")


def age_at_admission() -> Column:
    """Return anchor age plus calendar years to admission. Masked ages get no special handling."""
    return F.col("anchor_age").cast("long") + F.year("admittime") - F.col("anchor_year")


def age_band(age: ColumnOrName) -> Column:
    """Round the age down to a multiple of ten."""
    return F.floor(as_column(age) / 10) * 10


def days_to_death() -> Column:
    """Count full 24-hour periods from ICU admission to 00:00 on the date of death."""
    return count_full_periods("intime", F.col("dod").cast("timestamp_ntz"), DAY)


def died_in_hospital() -> Column:
    return null_as_false(F.col("hospital_expire_flag") == 1)


def has_died() -> Column:
    """Return true if a death is recorded, either during this admission or later."""
    return died_in_hospital() | F.col("dod").isNotNull()


def is_plausible() -> Column:
    low, high = PLAUSIBLE_RANGE
    return (F.col("valuenum") > low) & (F.col("valuenum") < high)


def is_below_normal() -> Column:
    return null_as_false(F.col("valuenum") < finite_or_null("lownormalvalue"))


def is_above_normal() -> Column:
    return null_as_false(F.col("valuenum") > finite_or_null("highnormalvalue"))


def range_status() -> Column:
    """Classify as 'low', 'high' or 'normal' by the item's normal range, ignoring missing bounds."""
    return (
        F.when(is_below_normal(), "low")
        .when(is_above_normal(), "high")
        .otherwise("normal")
    )


def select_reading_by_precedence(*order_cols: ColumnOrName) -> Column:
    """Return an aggregate that selects the reading with the highest ``order_cols``, as a struct.

    Ties are broken in favour of the most recent correction: the latest ``storetime`` (nulls rank
    oldest), then the highest ``valuenum``.
    """
    return F.max(F.struct(*order_cols, "storetime", "valuenum"))
