"""Row hashing and deterministic, hash-based random values."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, pmod, shiftrightunsigned, when, xxhash64


def row_hash(*values: Column) -> Column:
    """Return a 64-bit hash that, unlike plain ``xxhash64``, is sensitive to null positions."""
    return xxhash64(*[part for value in values for part in (value.isNull(), value)])


@dataclass(frozen=True)
class DeterministicRandom:
    """Generate random values that depend only on a seed, a row id and a random stream name.

    ``rand(seed)`` depends on partitioning. These values are reproducible across clusters and
    task retries, and streams with different names are independent.
    """

    seed: int
    row_id: Column | str

    def fraction(self, name: str) -> Column:
        """Return a uniform random value in [0, 1)."""
        return shiftrightunsigned(self._bits(name), 11) / float(2**53)

    def integer(self, name: str, low: int, high: int) -> Column:
        """Return a uniform random integer from ``low`` to ``high``, inclusive."""
        return pmod(self._bits(name), lit(high - low + 1)) + low

    def choice(self, name: str, values: Sequence[str]) -> Column:
        """Sample one of the values uniformly."""
        return get(
            lit(list(values)), self.integer(name, 0, len(values) - 1).cast("int")
        )

    def weighted(
        self, name: str, *outcomes: tuple[float, Column | str | None]
    ) -> Column:
        """Sample a value from ``(probability, value)`` pairs. The probabilities must sum to 1."""
        fraction = self.fraction(name)
        result = lit(outcomes[0][1])
        cumulative_probability = outcomes[0][0]
        for probability, value in outcomes[1:]:
            result = when(fraction >= cumulative_probability, value).otherwise(result)
            cumulative_probability += probability
        return result

    def _bits(self, name: str) -> Column:
        return xxhash64(self.row_id, lit(f"{self.seed}/{name}"))
