"""Deterministic random values derived from a seed, a row key and a label.

Unlike ``rand``, the results don't depend on partitioning or task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


class RandomDraws:
    """Hash-based random value generator for each row. Different labels give independent values."""

    def __init__(self, seed: int, *key_cols: Column | str):
        self._identity = F.xxhash64(F.lit(seed), *key_cols)

    def bits(self, label: str) -> Column:
        """Return 64 random bits."""
        return F.xxhash64(self._identity, F.lit(label))

    def below(self, bound: Column | int, label: str) -> Column:
        """Return a random integer in ``[0, bound)``."""
        return F.pmod(self.bits(label), F.lit(bound))

    def uniform(self, label: str) -> Column:
        """Return a uniform random double in ``[0, 1)``."""
        return F.shiftrightunsigned(self.bits(label), 11) / float(2**53)

    def chance(self, probability: float, label: str) -> Column:
        """Return true with the given probability."""
        return self.uniform(label) < probability
