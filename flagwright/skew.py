"""Hot key detection and salting for skewed joins and partitioned writes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagwright.scaling import get_shuffle_partitions

# Key counts at or below this threshold may be sampling noise.
_MIN_SAMPLE_COUNT = 5
# Salts are hash-partitioned, so many are needed per task to balance the load.
_SALTS_PER_TASK = 16


@dataclass(frozen=True)
class HotKeys:
    """Key values that each account for more than one task's share of a table.

    `shares` maps each hot key's hash to its fraction of the rows. The choice of hot keys affects only
    how work is distributed, never the result.
    """

    columns: Sequence[str]
    shares: Mapping[int, float]

    @classmethod
    def find(
        cls, rows: DataFrame, columns: Sequence[str], sample_share: float = 0.01
    ) -> HotKeys:
        """Detect hot keys from a sample of the rows. There are always fewer hot keys than shuffle partitions."""
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        key_counts_df = (
            rows.sample(sample_share, seed=0)
            .select(F.xxhash64(*columns).alias("key"))
            .rollup("key")
            .count()
        )
        top_counts = key_counts_df.orderBy(
            F.desc("count"), F.asc_nulls_first("key")
        ).take(num_partitions + 1)
        total = top_counts[0]["count"] if top_counts else 0
        threshold = max(total / num_partitions, _MIN_SAMPLE_COUNT)
        return cls(
            columns,
            {key: count / total for key, count in top_counts[1:] if count > threshold},
        )

    def holds_row(self) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        return F.xxhash64(*self.columns).isin(*self.shares)

    def salt_count(self, spark: SparkSession) -> Column:
        """Return each row's salt count: a hot key's share of all salts rounded up to a power of two, otherwise 1."""
        total_salts = _SALTS_PER_TASK * get_shuffle_partitions(spark)
        keys_by_salt_count = defaultdict(list)
        for key, share in self.shares.items():
            keys_by_salt_count[1 << int(share * total_salts).bit_length()].append(key)
        return F.coalesce(
            *(
                F.when(F.xxhash64(*self.columns).isin(keys), n)
                for n, keys in keys_by_salt_count.items()
            ),
            F.lit(1),
        )

    def salt(self, rows: DataFrame) -> Column:
        """Return a salt in the range [0, `salt_count`) for each row.

        The salt is deterministic, so task retries partition rows the same way. The partition ID spreads exact duplicates.
        """
        return F.pmod(
            F.hash(*rows.columns, F.spark_partition_id()),
            self.salt_count(rows.sparkSession),
        )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    hot_keys: HotKeys,
    how: str = "inner",
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Perform a salted `inner`, `left`, `left_semi` or `left_anti` join to a lookup table with few rows per key.

    Rows with a hot key are spread across tasks, and the matching lookup rows are replicated for each salt.
    Other keys add no overhead. Adaptive query execution alone does not handle the skew when the lookup
    has just been aggregated by the join key, which is usually the case.
    """
    join_keys = [*hot_keys.columns, *also_on]
    if not hot_keys.shares:
        return rows.join(lookup_df, join_keys, how)
    salted_df = rows.withColumn("salt", hot_keys.salt(rows))
    replicated_df = lookup_df.withColumn(
        "salt",
        F.explode(F.sequence(F.lit(0), hot_keys.salt_count(rows.sparkSession) - 1)),
    )
    return salted_df.join(replicated_df, [*join_keys, "salt"], how).drop("salt")


def repartition_for_write(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repartition so that each output partition is written as one file, or as several if its key is hot."""
    salted_df = rows.withColumn("salt", HotKeys.find(rows, columns).salt(rows))
    return salted_df.repartition(
        get_shuffle_partitions(rows.sparkSession), *columns, "salt"
    ).drop("salt")
