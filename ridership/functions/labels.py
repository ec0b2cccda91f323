"""Decoders for the feed's integer codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridership.schema import AGE_RANGE_LABELS, USER_TYPE_LABELS


def _decode(code: Column, labels: tuple[str, ...]) -> Column:
    # F.get returns NULL for an index outside the array (and for NULL), where
    # element_at would raise under ANSI mode.
    return F.get(F.array(*[F.lit(label) for label in labels]), code)


def user_type_label(code: Column) -> Column:
    """Label of a user type code; NULL for codes outside 0-3."""
    return _decode(code, USER_TYPE_LABELS)


def age_range_label(code: Column) -> Column:
    """Label of an age range code; NULL for codes outside 0-6."""
    return _decode(code, AGE_RANGE_LABELS)
