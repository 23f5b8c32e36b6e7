"""Helpers for organisation codes, which are inconsistent across manually maintained tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratechart.functions import ColumnOrName, as_column
from ratechart.spec import Match


def normalize_code(code: ColumnOrName, match_mode: Match = "fold") -> Column:
    """Normalise a code for comparison. "fold" mode uppercases it and trims trailing spaces.

    Unlike a collation, a normalised key still allows hash joins and hash aggregation.
    """
    return F.upper(F.rtrim(code)) if match_mode == "fold" else as_column(code)


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return F.coalesce(F.trim(text), F.lit("")) == ""
