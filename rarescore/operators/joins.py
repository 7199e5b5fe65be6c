"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarescore.functions.expressions import quoted
from rarescore.session import checkpoint, get_shuffle_partitions

MAX_BROADCAST_BYTES = 64 * 2**20


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup table that has one row per key.

    The lookup is materialised and its size estimated first. A small lookup is broadcast to avoid
    shuffling ``rows``. Otherwise the rows are salted by ``spread_by``, a column that varies within
    a key, and each lookup row is replicated only for the salts that occur with its key.
    """
    lookup = checkpoint(lookup)
    if _size_in_bytes(lookup) <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), list(keys), how)
    n_salts = get_shuffle_partitions(rows.sparkSession)
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(n_salts)))
    salted_lookup = (
        salted.select(*keys, "_salt").distinct().join(lookup.hint("merge"), list(keys))
    )
    return salted.join(salted_lookup.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def _size_in_bytes(rows: DataFrame) -> int:
    """Estimate Spark's in-memory size for rows of numeric, string and numeric array columns."""
    size_exprs = [str(8 * (len(rows.columns) + 1))]
    for name, dtype in rows.dtypes:
        if dtype == "string":
            size_exprs.append(f"coalesce(octet_length({quoted(name)}), 0)")
        elif dtype.startswith("array"):
            size_exprs.append(f"8 * coalesce(array_size({quoted(name)}), 0)")
    return rows.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0
