"""Join rows with a table of one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT_BUCKETS = 16


def lookup_join(rows: DataFrame, lookup: DataFrame, on: list[str], salt_cols: list[str], how: str = "left",
                buckets: int = SALT_BUCKETS) -> DataFrame:
    """Attach a one-row-per-key lookup to every row, safe for a key holding a large share of rows.

    The join is salted: each lookup row is copied into ``buckets`` salt values and each input
    row picks one by hashing its ``salt_cols``, so a hot key's rows spread over that many
    tasks. Adaptive execution broadcasts the lookup instead when it turns out small.
    """
    salt = "_salt"
    salted_rows = rows.withColumn(salt, F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(buckets)))
    salted_lookup = lookup.withColumn(salt, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))))
    return salted_rows.join(salted_lookup, [*on, salt], how).drop(salt)


def spread_join(rows: DataFrame, lookup: DataFrame, on: list[str], spread_by: str, how: str = "left", buckets: int = SALT_BUCKETS) -> DataFrame:
    """Attach a large one-row-per-key lookup to every row, safe for a key holding a large share of rows.

    Rows of a key are dealt into ``buckets`` parts by hashing ``spread_by``. Only the parts that
    occur meet the lookup, so a lookup as long as ``rows`` isn't multiplied, and a key's rows stay
    spread over that many tasks.
    """
    part = "_part"
    parted = rows.withColumn(part, F.pmod(F.xxhash64(spread_by), F.lit(buckets)))
    found = parted.select(*on, part).distinct().join(lookup, on)
    return parted.join(found, [*on, part], how).drop(part)
