"""Cleaning rules for raw subscriber, invoice and campaign columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight phone and internet services counted per telecom subscriber.
SERVICE_COLUMNS = (
    "PhoneService",
    "MultipleLines",
    "OnlineSecurity",
    "OnlineBackup",
    "DeviceProtection",
    "TechSupport",
    "StreamingTV",
    "StreamingMovies",
)

# Arm of the e-mail test that received no mail (the control group).
CONTROL_ARM = "No E-Mail"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def numeric_or_zero(c: Column | str) -> Column:
    """Text to double; blank, unparsable, NaN and null all give 0.0."""
    text = F.trim(_col(c).cast("string"))
    # a cast alone also takes suffixes, hexadecimal numbers and words such as Infinity
    parsed = F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double"))
    return F.coalesce(F.nanvl(parsed, F.lit(0.0)), F.lit(0.0))


def yes_flag(c: Column | str) -> Column:
    """1 when the value is exactly 'Yes' (case and blanks matter), else 0."""
    return _col(c).eqNullSafe("Yes").cast("int")


def service_count(columns=SERVICE_COLUMNS) -> Column:
    """How many of the given service columns are exactly 'Yes'."""
    total = F.lit(0)
    for name in columns:
        total = total + yes_flag(name)
    return total.cast("int")


def strip_lower(c: Column | str) -> Column:
    """Lower-case text with all leading and trailing white space removed."""
    return F.lower(F.regexp_replace(_col(c).cast("string"), r"^\s+|\s+$", ""))


def readable_label(c: Column | str) -> Column:
    """A yes/no or integer label, in any case and spacing, as int; null for anything else."""
    text = strip_lower(c)
    return F.when(text == "yes", F.lit(1)).when(text == "no", F.lit(0)).otherwise(text.try_cast("int"))


def normalized_label(c: Column | str) -> Column:
    """A yes/no or integer label, in any case and spacing, as int.

    'yes' -> 1, 'no' -> 0, integer text -> that integer.  Anything else, null
    included, fails the job with a message that names the value.
    """
    label = readable_label(c)
    unknown = F.concat(F.lit("unknown churn label: "), F.coalesce(_col(c).cast("string"), F.lit("NULL")))
    return F.when(label.isNotNull(), label).otherwise(F.raise_error(unknown).cast("int"))


def treatment_flag(c: Column | str, control: str = CONTROL_ARM) -> Column:
    """0 for the control arm (exact text), 1 for every other arm, null included."""
    return (~_col(c).eqNullSafe(control)).cast("int")


def customer_key(c: Column | str) -> Column:
    """A whole-number customer id stored as double or text, as bigint."""
    return _col(c).cast("double").cast("bigint")


def is_cancellation(c: Column | str) -> Column:
    """True when the invoice number starts with upper-case 'C'; null stays False."""
    return F.coalesce(_col(c).cast("string").startswith("C"), F.lit(False))
