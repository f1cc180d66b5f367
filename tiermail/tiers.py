"""Tier configuration that compiles to column expressions.

Rows represent a tier as ``tier_rank``, its position in priority order, where 0 is the best tier.
Finding a group's best tier is then a plain integer ``min``, and names and banner text are added
after the last shuffle, without a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, get, lit, when

from tiermail.functions.constants import value_at


@dataclass(frozen=True)
class Tier:
    """A membership tier and its report, list, detection rule and banner settings."""

    tier: str
    priority: int
    list_name: str
    subject: str
    list_id_override: str | None
    rule_name: str
    banner_title: str
    banner_body: str
    rule_active: bool = True


class Tiers:
    """A collection of tiers, ordered from best (lowest ``priority`` value) to worst."""

    def __init__(self, tiers: Iterable[Tier]) -> None:
        self._tiers = sorted(tiers, key=lambda tier: (tier.priority, tier.tier))

    def __iter__(self) -> Iterator[Tier]:
        return iter(self._tiers)

    def __len__(self) -> int:
        return len(self._tiers)

    def values(self, attribute: str) -> list:
        """Return the given attribute of every tier, in rank order."""
        return [getattr(tier, attribute) for tier in self]

    def digest(self) -> str:
        """Return a short hash of the tier configuration for change detection."""
        return sha256(repr(self._tiers).encode()).hexdigest()[:16]

    def attribute(self, name: str, rank_col: str = "tier_rank") -> Column:
        """Look up a tier attribute by rank, returning null for a null rank."""
        data_type = "int" if name == "priority" else "string"
        return value_at(self.values(name), col(rank_col), data_type).alias(name)

    def name_or_none(self, rank_col: str = "tier_rank") -> Column:
        """Look up a tier name by rank, returning the string ``none`` for a null rank."""
        return coalesce(self.attribute("tier", rank_col), lit("none")).alias("tier")

    def best_rank(self, predicate: Callable[[Tier], Column]) -> Column:
        """Return the rank of the best tier matching the predicate, or null if none matches."""
        return coalesce(*self._passed(predicate), lit(None).cast("int"))

    def ranks_where(self, predicate: Callable[[Tier], Column]) -> Column:
        """Return an array of tier ranks, with null for tiers that don't match the predicate."""
        return array(*self._passed(predicate)).cast("array<int>")

    def rank_of(self, name: Column) -> Column:
        """Look up a tier rank by name, returning null for an unknown name."""
        return self.best_rank(lambda tier: name == tier.tier)

    def rule_is_active(self) -> Column:
        """Return whether the rule for a row's ``tier_rank`` is enabled. Never null."""
        return value_at(
            self.values("rule_active"), col("tier_rank"), "boolean"
        ).eqNullSafe(True)

    def with_active_rule(self, lists_df: DataFrame) -> DataFrame:
        """Filter disjoint lists to tiers with an enabled rule, with no fallback to a lower tier."""
        return (
            lists_df
            if all(self.values("rule_active"))
            else lists_df.filter(self.rule_is_active())
        )

    def per_tier(self, agg_fn: Callable[[Column], Column]) -> Column:
        """Return an array of integer aggregates by rank, passing ``agg_fn`` each tier's filter."""
        aggregates = [agg_fn(col("tier_rank") == rank) for rank in range(len(self))]
        return array(*aggregates).cast("array<bigint>")

    def in_best_tier(self, agg_fn: Callable[[Column], Column], value: Column) -> Column:
        """Aggregate an integer column over the rows in a group's best tier.

        Unlike ``min`` of a struct, this keeps the aggregation hash-based.
        """
        by_rank = self.per_tier(lambda is_in_tier: agg_fn(when(is_in_tier, value)))
        return get(by_rank, F.min("tier_rank"))

    def ranked(self, df: DataFrame) -> DataFrame:
        """Replace ``tier`` with ``tier_rank`` and drop rows with an unknown tier."""
        valid_df = df.filter(col("tier").isin(self.values("tier")))
        return valid_df.withColumn("tier_rank", self.rank_of(col("tier"))).drop("tier")

    def named(self, df: DataFrame) -> DataFrame:
        """Replace ``tier_rank`` with ``tier``, preserving column order."""
        return df.select(
            [
                self.attribute("tier") if name == "tier_rank" else name
                for name in df.columns
            ]
        )

    def spread(
        self, df: DataFrame, predicate: Callable[[Tier], Column] | None = None
    ) -> DataFrame:
        """Explode each row into one row per ``tier_rank``, optionally filtered by a predicate."""
        ranks = self.ranks_where(predicate or (lambda tier: lit(True)))
        return df.withColumn("tier_rank", explode(ranks)).filter(
            col("tier_rank").isNotNull()
        )

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``tier_rank``, for results that must include tiers with no data."""
        ranks_df = spark.range(len(self), numPartitions=1)
        return ranks_df.select(col("id").cast("int").alias("tier_rank"))

    def _passed(self, predicate: Callable[[Tier], Column]) -> list[Column]:
        return [when(predicate(tier), rank) for rank, tier in enumerate(self)]
