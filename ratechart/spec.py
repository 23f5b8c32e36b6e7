"""Dashboard configuration: the measures to chart and the labels used to identify inputs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from fractions import Fraction
from typing import Literal, get_args

Match = Literal["fold", "exact"]
OnInvalid = Literal["null", "error"]

# The measures reported in the monthly submissions.
ESTIMATE = "ESTIMATE_65_PLUS"
REGISTER = "REGISTER_65_PLUS"
LIST_SIZE = "LIST_SIZE_65_PLUS"
CARE_HOME = "CARE_HOME_65_PLUS"
REFERRALS = "REFERRALS_65_PLUS"
REVIEWS = "REVIEWS_65_PLUS"
KNOWN_MEASURES = (ESTIMATE, REGISTER, LIST_SIZE, CARE_HOME, REFERRALS, REVIEWS)

# The target ratio of people on a register to people estimated to have the condition.
TARGET = Fraction(2, 3)


@dataclass(frozen=True)
class ChartSpec:
    """Configuration for one dashboard.

    Attributes:
        cutover: The date that splits every series into a "pre" and a "post" phase.
        sigmas: The distance of the control limits from the centre line, in standard errors.
        match: How codes are matched in lookups. "fold" ignores case and trailing spaces.
        on_invalid: Whether division by zero or a negative variance returns null or fails the job.
    """

    # Input labels, as they appear in the feeds and the hierarchy.
    denominator_measure: str = ESTIMATE
    numerator_measure: str = REGISTER
    unit_types: tuple[str, ...] = ("CCG", "SUB_ICB_LOC")
    board_types: tuple[str, ...] = ("STP", "ICB")
    region_type: str = "REGION"
    total_type: str = "COUNTRY_RESPONSIBILITY"
    unit_kind: str = "CLINICAL COMMISSIONING GROUP"

    # Output labels, as they are published.
    unit_level: str = "Sub ICB"
    board_level: str = "ICB"
    region_level: str = "Region"
    total_level: str = "National"
    total_code: str = "ALL"

    cutover: date = date(2020, 3, 1)
    sigmas: float = 3.0
    match: Match = "fold"
    on_invalid: OnInvalid = "null"

    def __post_init__(self) -> None:
        if self.match not in get_args(Match):
            raise ValueError(
                f"match must be one of {get_args(Match)}, not {self.match!r}"
            )
        if self.on_invalid not in get_args(OnInvalid):
            raise ValueError(
                f"on_invalid must be one of {get_args(OnInvalid)}, not {self.on_invalid!r}"
            )
        if self.sigmas <= 0:
            raise ValueError(f"sigmas must be positive, not {self.sigmas}")

    @property
    def measures(self) -> dict[str, str]:
        """The feed measures that supply the rate's denominator and numerator."""
        return {
            "denominator": self.denominator_measure,
            "numerator": self.numerator_measure,
        }

    @property
    def charted_types(self) -> tuple[str, ...]:
        """The organisation types the dashboard reads. Boards and regions roll up from units."""
        return (*self.unit_types, self.total_type)

    @property
    def org_types(self) -> tuple[str, ...]:
        """All organisation types that are expected to report."""
        return (*self.unit_types, *self.board_types, self.region_type, self.total_type)


DEFAULT_SPEC = ChartSpec()
