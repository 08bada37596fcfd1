"""Join strategies for skewed keys."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions.basic import all_not_null
from hashmark.operators.columns import create_local_dataframe
from hashmark.scratch import materialize, materialized
from hashmark.session import shuffle_partitions

# A hot key must account for more than 0.1% of the rows, so there are fewer than 1,000 hot keys.
_HOT_KEY_FRACTION = 0.001
_MIN_HOT_ROWS = 1000

# The Bloom filter has at most 2 ** 19 64-bit words. With two million keys, the false positive rate is about 1%.
_KEY_FILTER_ADDRESS_BITS = 19


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df``, which has at most one row per key, onto ``fact_df``.

    No broadcast hint is used, so Spark broadcasts the lookup only if it is below the session's broadcast threshold.
    Otherwise both sides are shuffled and adaptive query execution (AQE) splits skewed partitions. This requires each
    side to come directly from a shuffle, which is not true of a lookup just aggregated by the join keys. The lookup
    is therefore first repartitioned on a different expression, using a hash so that task retries are deterministic.
    """
    return fact_df.join(lookup_df.repartition(F.xxhash64(*keys)), list(keys), how)


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of string or integer key columns, independent of integer width."""
    return F.xxhash64(*(F.col(name).cast("string") for name in keys))


@contextmanager
def key_sieve(
    hashes: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[[DataFrame], tuple[DataFrame, DataFrame]]]:
    """Yield a function that splits a DataFrame into possible key matches and definite non-matches without a shuffle.

    ``hashes`` has one column, the ``key_hash`` of the keys to match, used to build a Bloom filter of bounded size.
    There are no false negatives, but false positives grow with the key count, so an exact join or grouping must follow.
    """

    def get_word_index_and_mask(hash_value: Column) -> tuple[Column, Column]:
        first_bit, second_bit, third_bit = (
            F.call_function(
                "shiftleft",
                F.lit(1).cast("bigint"),
                F.shiftright(hash_value, shift).bitwiseAND(63).cast("int"),
            )
            for shift in (0, 6, 12)
        )
        return F.shiftrightunsigned(
            hash_value, 64 - _KEY_FILTER_ADDRESS_BITS
        ), first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)

    def split_by_bloom_filter(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        probe_index, probe_mask = get_word_index_and_mask(key_hash(keys))
        probed_df = df.withColumn("_word", probe_index).join(
            F.broadcast(bloom_filter_df), "_word", "left"
        )
        might_match = F.zeroifnull("_bits").bitwiseAND(probe_mask) == probe_mask
        return probed_df.filter(might_match).drop("_word", "_bits"), probed_df.filter(
            ~might_match
        ).drop("_word", "_bits")

    word_index, bit_mask = get_word_index_and_mask(hashes[0])
    with materialized(
        hashes.groupBy(word_index.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    ) as bloom_filter_df:
        yield split_by_bloom_filter


def hot_keys(keys: Sequence[str], count_col: str, n_rows: int) -> Column:
    """Return an aggregate that collects hot keys, given per-key counts in ``count_col`` and ``n_rows`` total rows."""
    return F.collect_list(
        F.when(
            F.col(count_col) > max(_HOT_KEY_FRACTION * n_rows, _MIN_HOT_ROWS),
            F.struct(*keys),
        )
    )


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_key_values: Sequence[Sequence],
) -> DataFrame:
    """Inner-join a lookup too large to broadcast, salting hot keys to distribute their fact rows across all tasks.

    Only hot keys' lookup rows are replicated. The salt comes from the partition ID, so task retries are deterministic.
    """
    if not hot_key_values:
        return fact_df.join(lookup_df.hint("merge"), list(keys))
    spark = fact_df.sparkSession
    hot_keys_df = create_local_dataframe(
        spark, hot_key_values, fact_df.select(*keys).schema.toDDL()
    )
    salt_counts_df = F.broadcast(
        hot_keys_df.withColumn("_salts", F.lit(4 * shuffle_partitions(spark)))
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    salted_df = fact_df.join(salt_counts_df, list(keys), "left").withColumn(
        "_salt", F.pmod(F.spark_partition_id(), n_salts)
    )
    replicated_df = lookup_df.join(salt_counts_df, list(keys), "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts").hint("merge"), [*keys, "_salt"])
        .drop("_salt")
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_bucket: int = 500
) -> DataFrame:
    """Left-join two file scans where a single key may produce more output rows than one task can handle.

    AQE only considers input size, so it cannot detect this fan-out. Each side of a hot key is split into salt
    buckets, every left bucket is joined to every right bucket, and the partition count is fixed to prevent coalescing.
    Buckets are assigned by scan position, which is deterministic across task retries and also spreads duplicate rows.
    """
    tagged_df = left.select(*keys, F.lit(True).alias("_is_left")).union(
        right.select(*keys, F.lit(False))
    )
    bucket_counts_df = (
        tagged_df.dropna()
        .groupBy(*keys)
        .agg(
            F.ceil(F.count_if("_is_left") / rows_per_bucket).alias("_n_left"),
            F.ceil(F.count_if(~F.col("_is_left")) / rows_per_bucket).alias("_n_right"),
        )
    )
    hot_keys_df = materialize(
        bucket_counts_df.filter(F.greatest("_n_left", "_n_right") > 1)
    )

    def salt_and_replicate(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        joined_df = df.withColumn(
            "_place", F.xxhash64(F.monotonically_increasing_id())
        ).join(hot_keys_df, list(keys), "left")
        n_salts, n_other_salts = (
            F.greatest(f"_n{side}", F.lit(1)) for side in (salt_col, other_salt_col)
        )
        # Rows with a null join key never match, so they can go to any partition.
        salt = F.when(all_not_null(*keys), F.pmod("_place", n_salts)).otherwise(
            F.col("_place")
        )
        other_salts = F.explode(F.sequence(F.lit(0), n_other_salts - 1))
        replicated_df = joined_df.select(
            *df.columns, salt.alias(salt_col), other_salts.alias(other_salt_col)
        )
        return replicated_df.repartition(
            shuffle_partitions(df.sparkSession), *keys, "_left", "_right"
        )

    # Force a sort-merge join so Spark does not broadcast millions of rows just because their files are small.
    salted_right_df = salt_and_replicate(right, "_right", "_left").hint("merge")
    return (
        salt_and_replicate(left, "_left", "_right")
        .join(salted_right_df, [*keys, "_left", "_right"], "left")
        .drop("_left", "_right")
    )
