"""Storage-independent access to a retail chain's tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from tillcast.rules import DEFAULT_RULES, RetailRules
from tillcast.schemas import CATEGORIES, ITEMS, PAIRS, SALES, SHOPS, SNAPSHOT_SCHEMAS


def read_snapshot_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SNAPSHOT_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


@dataclass(frozen=True)
class RetailData:
    """A retail chain's tables and business rules. Tables are loaded lazily."""

    table: Callable[[str], DataFrame]
    rules: RetailRules = DEFAULT_RULES

    @classmethod
    def from_snapshot(
        cls, spark: SparkSession, folder: str, rules: RetailRules = DEFAULT_RULES
    ) -> RetailData:
        return cls(cache(partial(read_snapshot_table, spark, folder)), rules)

    @classmethod
    def from_frames(
        cls, tables: Mapping[str, DataFrame], rules: RetailRules = DEFAULT_RULES
    ) -> RetailData:
        return cls(tables.__getitem__, rules)

    def replacing(self, **overrides: DataFrame) -> RetailData:
        """Return a copy with the named tables overridden by the given DataFrames."""
        return RetailData(
            lambda name: overrides[name] if name in overrides else self.table(name),
            self.rules,
        )

    @property
    def sales(self) -> DataFrame:
        return self.table(SALES.name)

    @property
    def pairs(self) -> DataFrame:
        """The shop and item pairs to forecast."""
        return self.table(PAIRS.name)

    @property
    def items(self) -> DataFrame:
        return self.table(ITEMS.name)

    @property
    def categories(self) -> DataFrame:
        return self.table(CATEGORIES.name)

    @property
    def shops(self) -> DataFrame:
        return self.table(SHOPS.name)

    @property
    def glossary(self) -> DataFrame:
        """Cached responses from a translation service."""
        return self.table("glossary")

    @property
    def gazetteer(self) -> DataFrame:
        """Cached responses from a geocoding service."""
        return self.table("gazetteer")
