"""Business rules for transforming a retail chain's raw sales records into reportable sales."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

# Category group -> member category IDs.
CATEGORY_GROUPS = {
    "accessories": range(0, 8),
    "consoles": range(10, 18),
    "games": range(18, 32),
    "cards": range(32, 37),
    "movies": range(37, 42),
    "books": range(42, 55),
    "music": range(55, 61),
    "gifts": range(61, 73),
    "programs": range(73, 79),
    "other": (8, 9, 79, 80, 81, 82, 83),
}

# Display order of the category groups in charts.
GROUP_DISPLAY_ORDER = (
    "games",
    "consoles",
    "gifts",
    "movies",
    "accessories",
    "music",
    "cards",
    "programs",
    "books",
    "other",
)

# Duplicate shop ID -> canonical shop ID used in reports.
SHOP_MERGES = {11: 10, 23: 24, 40: 39}

# Online and mobile shops, which have no fixed location to geocode.
SHOPS_WITHOUT_ADDRESS = (9, 12, 55)

# City -> IDs of the shops whose names abbreviate it.
CITY_OVERRIDES = {"Н Новгород": (34, 35), "Ростов На Дону": (39, 40, 41)}


@dataclass(frozen=True)
class RetailRules:
    """Configuration specific to one retail chain.

    Attributes:
        first_month: First day of the month whose ``date_block_num`` is 0.
        end_month: Exclusive end of the reporting calendar, given as the first day of a month.
        outlier_units: Daily unit counts at or above this threshold are treated as data entry errors.
    """

    first_month: date = date(2013, 1, 1)
    end_month: date = date(2015, 11, 1)
    outlier_units: int = 700
    category_groups: Mapping[str, Sequence[int]] = field(
        default_factory=CATEGORY_GROUPS.copy
    )
    group_display_order: Sequence[str] = GROUP_DISPLAY_ORDER
    shop_merges: Mapping[int, int] = field(default_factory=SHOP_MERGES.copy)
    shops_without_address: Sequence[int] = SHOPS_WITHOUT_ADDRESS
    city_overrides: Mapping[str, Sequence[int]] = field(
        default_factory=CITY_OVERRIDES.copy
    )

    @property
    def calendar_months(self) -> int:
        """Number of months in the reporting calendar."""
        return self.month_number(self.end_month)

    def month_number(self, day: date) -> int:
        """Return the ``date_block_num`` of the month containing ``day``."""
        return (
            12 * (day.year - self.first_month.year) + day.month - self.first_month.month
        )

    @classmethod
    def from_json(cls, text: str) -> RetailRules:
        """Override the defaults with a JSON object keyed by field name; months use ``yyyy-mm`` format."""
        settings = json.loads(text)
        for name in {"first_month", "end_month"} & settings.keys():
            settings[name] = date.fromisoformat(f"{settings[name]}-01")
        if "shop_merges" in settings:
            settings["shop_merges"] = {
                int(alias): canonical
                for alias, canonical in settings["shop_merges"].items()
            }
        return cls(**settings)


DEFAULT_RULES = RetailRules()
