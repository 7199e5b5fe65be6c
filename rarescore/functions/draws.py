"""Deterministic random draws based on a hash of the row id.

``DataFrame.sample`` seeds each partition, so its sample changes with the file layout and when a
task is retried on reshuffled input. Hashing the id makes each draw independent of partitioning.
"""

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from rarescore.errors import SettingsError


def uniform_draw(*seeds: int) -> Column:
    """Map ``id`` to a uniform value in [0, 1). Different seeds produce independent draws."""
    return F.expr(_uniform_sql(seeds))


def poisson_draw(mean: float, *seeds: int) -> Column:
    """Map ``id`` to a Poisson count using inverse transform sampling."""
    if not 0 <= mean < math.inf:
        raise SettingsError(
            f"the sampling fraction must be finite and not negative, got {mean}"
        )
    if mean == 0:
        return F.lit(0)
    min_count, cdf = _poisson_cdf_table(mean)
    thresholds = [f"{prob!r}D" for prob in cdf]
    uniform = _uniform_sql(seeds)
    # Fast path: at typical sampling fractions, nearly every row takes the first or second branch.
    return F.expr(f"""{min_count} + CASE WHEN {uniform} < {thresholds[0]} THEN 0
                           WHEN {uniform} < {thresholds[1]} THEN 1
                           ELSE size(filter(array({", ".join(thresholds)}), step -> step <= {uniform}))
                      END""")


def _uniform_sql(seeds: tuple[int, ...]) -> str:
    """Build SQL that scales the top 53 bits of the hash (a double's precision) to [0, 1)."""
    seed_args = "".join(f"{seed:d}L, " for seed in seeds)
    return f"shiftrightunsigned(xxhash64({seed_args}id), 11) * {2.0**-53!r}D"


def _poisson_cdf_table(mean: float) -> tuple[int, list[float]]:
    """Return a lower bound on the count for a 53-bit draw, and the CDF starting at that count."""
    half_width = 10 * math.sqrt(mean) + 10
    counts = range(max(0, math.floor(mean - half_width)), math.ceil(mean + half_width))
    pmf = [math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in counts]
    cdf = list(accumulate(pmf))
    return counts.start, [prob / cdf[-1] for prob in cdf]
