"""Skew handling for hubs (hot keys): items seen by nearly every user, or users who have seen nearly every item.

A self-join on a hub would produce every pair of its neighbors. Instead, each neighbor records its hubs in
a bitmask, and ANDing two masks gives the hubs a pair shares. The choice of hubs affects only performance.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cowatch.operators.joins import estimate_key_counts

# A key whose degree exceeds this threshold is a hub.
HUB_PARTNERS = 1_000
MASK_BITS = 63


@dataclass(frozen=True)
class Hubs:
    """The values of the column `key` that are treated as hubs."""

    key: str
    ids: list[int]

    @classmethod
    def among(cls, pairs: DataFrame, key: str, most: int = MASK_BITS) -> Self:
        """Find up to `most` of the largest hubs in materialized, distinct pairs. The rest are joined as regular keys."""
        hot_keys = estimate_key_counts(key, partners=pairs).filter(
            F.col("partners") > HUB_PARTNERS
        )
        return cls(
            key,
            [
                row[key]
                for row in hot_keys.orderBy(F.desc("partners"), key).take(
                    min(most, MASK_BITS)
                )
            ],
        )

    @property
    def is_hub(self) -> Column:
        """Whether a row's key is a hub."""
        return F.col(self.key).isin(self.ids)

    @property
    def mask(self) -> Column:
        """An aggregate expression for the bitmask of the hubs in a group, aliased as `hubs`."""
        bits = (
            F.when(F.col(self.key) == hub_id, 1 << bit_index)
            for bit_index, hub_id in enumerate(self.ids)
        )
        return F.bit_or(F.coalesce(*bits, F.lit(0).cast("bigint"))).alias("hubs")


def count_shared_hubs(mask: str, other_mask: str) -> Column:
    """Count the hubs that two bitmasks have in common."""
    return F.bit_count(F.col(mask).bitwiseAND(F.col(other_mask)))
