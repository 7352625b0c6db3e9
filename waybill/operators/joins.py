"""Join helpers that keep partitions balanced when keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

MAX_BROADCAST_BYTES = 32 << 20
NUM_SALTS = 1024


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to `df` if its JSON-encoded size is at most `max_bytes`.

    Larger inputs fall back to a shuffle join, where adaptive query execution splits hot keys.
    """
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return broadcast(df) if (size_bytes or 0) <= max_bytes else df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality. The key columns come from `left`."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def full_outer_join_null_safe(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Perform a null-safe full outer join of two tables with one row per `key`, including null."""
    condition = col(key).eqNullSafe(col("_key"))
    joined = left.join(right.withColumnRenamed(key, "_key"), condition, "full")
    return joined.withColumn(key, coalesce(key, "_key")).drop("_key")


def join_salted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    salt_rows: int = 1000,
) -> DataFrame:
    """Perform a salted inner join for keys that are skewed on both sides.

    For each hot key, left rows are salted by `spread_by` into buckets of about `salt_rows` rows,
    and right rows are replicated to every bucket.
    """
    salts_per_key = ceil(count("*") / salt_rows).alias("_salts")
    hot_keys = broadcast_if_small(
        left.groupBy(*keys).agg(salts_per_key).filter(col("_salts") > 1)
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, list(keys), "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    salted_left = add_salt(left, pmod(xxhash64(spread_by), num_salts))
    replicated_right = add_salt(
        right, explode(sequence(lit(0).cast("long"), num_salts - 1))
    )
    return salted_left.join(replicated_right, [*keys, "_salt"]).drop("_salt")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: Sequence[Column], spread_by: str
) -> DataFrame:
    """Add group-level aggregates to each row, as a skew-safe alternative to an unordered window.

    Rows are salted by `spread_by`, which should vary within a group. A group's aggregates are
    replicated once per salt present in it, so large groups are spread across many tasks and small
    groups never get more replicas than they have rows.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(NUM_SALTS)))
    replicated_aggs = (
        salted.groupBy(*keys)
        .agg(*aggregates, collect_set("_salt").alias("_salt"))
        .withColumn("_salt", explode("_salt"))
    )
    return join_null_safe(salted, replicated_aggs, [*keys, "_salt"]).drop("_salt")
