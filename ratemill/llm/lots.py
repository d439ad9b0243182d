"""Pseudorandom sort keys derived only from row contents, so the ordering is deterministic across task retries."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, spark_partition_id, xxhash64

from ratemill.llm.frames import broadcast_if_small, materialize


class RandomKeyAssignment(NamedTuple):
    """The ``rows`` with their random key (``lot``), and ``stubs``, a cheap-to-read projection without ``row``."""

    rows: DataFrame
    stubs: DataFrame


def assign_random_keys(df: DataFrame, salt: str, seed: int = 0) -> RandomKeyAssignment:
    """Add a 64-bit random key, ``lot``, for each ``row`` struct. Other columns must be narrow and derived from ``row``.

    Each ``salt`` and ``seed`` produces independent keys. Duplicate rows also get independent keys, so any number of
    duplicates neither cluster in the ordering nor cause partition skew.
    """
    # Cast to string because the row may contain maps, which Spark cannot hash.
    hashed_df = df.withColumn(
        "lot", xxhash64(lit(salt), lit(seed), col("row").cast("string"))
    )
    keys_df = materialize(hashed_df.drop("row"))
    collisions_df = materialize(
        keys_df.groupBy("lot").count().filter("count > 1").select("lot")
    )
    if collisions_df.isEmpty():
        return RandomKeyAssignment(hashed_df, keys_df)
    collisions_df = broadcast_if_small(collisions_df)
    rehashed_df = materialize(
        _resolve_key_collisions(hashed_df.join(collisions_df, "lot", "left_semi"))
    )
    return RandomKeyAssignment(
        rows=hashed_df.join(collisions_df, "lot", "left_anti").unionByName(rehashed_df),
        stubs=keys_df.join(collisions_df, "lot", "left_anti").unionByName(
            rehashed_df.drop("row")
        ),
    )


def _resolve_key_collisions(colliding_df: DataFrame) -> DataFrame:
    """Number the rows that share a key from 1, then rehash each key with its row number.

    To avoid skew, rows are numbered within each input partition (``heap``) and then offset. Only the per-partition
    counts for a key are gathered in a single task.
    """
    group_cols = ["lot", "heap"]
    tagged_df = materialize(colliding_df.withColumn("heap", spark_partition_id()))
    preceding_count = F.sum("count").over(
        Window.partitionBy("lot").orderBy("heap")
    ) - col("count")
    offsets_df = (
        tagged_df.groupBy(*group_cols)
        .count()
        .select(*group_cols, preceding_count.alias("offset"))
    )
    row_num = col("offset") + row_number().over(
        Window.partitionBy(*group_cols).orderBy("lot")
    )
    return (
        tagged_df.join(offsets_df, group_cols)
        .withColumn("lot", xxhash64("lot", row_num))
        .drop("heap", "offset")
    )
