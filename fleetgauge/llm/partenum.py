"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): sufficiently similar sets are guaranteed to share a signature.

The feature domain is partitioned into groups, and each group into parts. A signature is a set's projection onto
all but a few parts of one group, and every such subset of parts is enumerated. Similar sets differ in so few
features that, by the pigeonhole principle, some group has no more differences than there are omitted parts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.llm.words import splitmix64


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a Jaccard similarity threshold of ``percent`` / 100.

    Sets are bucketed by size into bands, each identified by its number of groups. A band has ``headroom_percent``
    more groups than the guarantee requires, so that a set can drop its most frequent signatures.
    """

    percent: int
    parts: int = 3
    left_out: int = 1
    headroom_percent: int = 15

    def __post_init__(self):
        if not (
            0 < self.percent <= 100
            and 0 <= self.left_out < self.parts
            and self.headroom_percent >= 0
        ):
            raise ValueError(f"{self} cannot guarantee a shared signature")

    def bands(self, size: int) -> Iterator[int]:
        """Yield the bands in which a set needs signatures. A pair is matched in the band of its smaller set."""
        min_groups = self._groups_needed(-(-size * self.percent // 100))
        own_groups = self._groups_needed(size)
        band = 0
        while band < own_groups:
            band = math.floor(band * max(1.5, 100 / self.percent)) + 1
            if band >= min_groups:
                yield band

    def signatures(self, features: np.ndarray, band: int) -> np.ndarray:
        """Compute the signatures of a set of 64-bit hashes. Each projection is encoded as the sum of its features."""
        part_sums = np.zeros(band * self.parts, np.uint64)
        np.add.at(
            part_sums, (features % np.uint64(len(part_sums))).astype(np.intp), features
        )
        subsets = list(combinations(range(self.parts), self.parts - self.left_out))
        projections = part_sums.reshape(self.parts, band)[subsets].sum(axis=1).ravel()
        projection_ids = np.arange(len(projections), dtype=np.uint64) + np.uint64(
            band << 32
        )
        return (projections + splitmix64(projection_ids)).view(np.int64)

    def spare(self, size: Column, band: Column) -> Column:
        """Return how many signatures a set can drop and still share one with every similar set.

        A group with d differences keeps at least ``left_out + 1 - d`` matching signatures. The maximum number of
        differences in a pair depends on its smaller set, which is no larger than this one and belongs to the band.
        """
        capacity = band.cast("bigint") * (self.left_out + 1)
        max_diffs_by_size = F.floor(size * (100 - self.percent) / self.percent)
        max_diffs_by_band = F.floor(capacity * 100 / (100 + self.headroom_percent)) - 1
        return capacity - F.least(max_diffs_by_size, max_diffs_by_band) - 1

    def _groups_needed(self, size: int) -> int:
        max_diffs = size * (100 - self.percent) // self.percent
        return math.ceil(
            (max_diffs + 1)
            * (100 + self.headroom_percent)
            / (100 * (self.left_out + 1))
        )
