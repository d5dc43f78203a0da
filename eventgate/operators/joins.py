"""Skew-resistant joins between a very large DataFrame and a smaller one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventgate.operators.groups import NUM_SALT_BUCKETS
from eventgate.session import materialize

MAX_BROADCAST_BYTES = 64 << 20
# Conservative estimate of the per-entry overhead in a broadcast hash table.
_BYTES_PER_ENTRY = 64
# A key is hot if it accounts for at least 1/N of the rows, which also caps the number of hot keys at N.
_MAX_FREQUENT_KEYS = 10_000

# Maximum Bloom filter size in 64-bit words. The false positive rate is about 3% at 30 million keys.
_FILTER_WORDS = 1 << 22
_BITS_PER_KEY = 4


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left join ``rows`` to the lookup ``table``, which must have at most one row per join key.

    Runs a job to estimate the table's size and broadcasts it if it is small enough. Otherwise uses a salted shuffle
    join: rows with a hot or null key are spread across salt buckets, and the lookup row for each hot key is
    replicated to every bucket.
    """
    entry_bytes = F.octet_length(F.to_json(F.struct("*"))) + _BYTES_PER_ENTRY
    if table.agg(F.zeroifnull(F.sum(entry_bytes))).first()[0] <= max_broadcast_bytes:
        return rows.join(F.broadcast(table), key, "left")

    key_counts = materialize(rows.groupBy(key).agg(F.count("*").alias("_n_rows")))
    is_hot_key = (
        F.col("_n_rows") * _MAX_FREQUENT_KEYS
        >= key_counts.agg(F.sum("_n_rows")).scalar()
    )
    hot_keys = F.broadcast(
        key_counts.filter(is_hot_key).select(key, F.lit(True).alias("_is_frequent"))
    )
    salt = F.when(
        F.col("_is_frequent") | F.col(key).isNull(),
        F.spark_partition_id() % NUM_SALT_BUCKETS,
    ).otherwise(0)
    all_salts = F.sequence(
        F.lit(0), F.when(F.col("_is_frequent"), NUM_SALT_BUCKETS - 1).otherwise(0)
    )
    salted_df = (
        rows.join(hot_keys, key, "left").withColumn("_salt", salt).drop("_is_frequent")
    )
    replicated_df = (
        table.join(hot_keys, key, "left")
        .withColumn("_salt", F.explode(all_salts))
        .drop("_is_frequent")
    )
    return salted_df.join(replicated_df, [key, "_salt"], "left").drop("_salt")


def prefilter_by_key(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep all rows whose key is in ``keys_df``, plus a few false positives, without shuffling ``rows``.

    Use this before an exact join between a batch and a large history table, so that only candidate rows are shuffled.
    The keys are broadcast as a Bloom filter of bounded size: more keys only raise the false positive rate.
    """
    return split_by_prefilter(rows, keys_df, key)[0]


def split_by_prefilter(
    rows: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows that pass :func:`prefilter_by_key` and the rows that do not."""
    word_index = F.pmod(F.xxhash64(key), F.lit(_FILTER_WORDS))
    bit_masks = (_bit_mask(F.hash(F.lit(seed), key)) for seed in range(_BITS_PER_KEY))
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(key_mask).alias("_bits")
    )
    is_in_filter = (word_index == F.col("_word")) & (
        key_mask.bitwiseAND(F.col("_bits")) == key_mask
    )
    return tuple(
        rows.join(F.broadcast(bloom_filter), is_in_filter, how)
        for how in ("left_semi", "left_anti")
    )


def _bit_mask(position: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(position, F.lit(64))
    )
