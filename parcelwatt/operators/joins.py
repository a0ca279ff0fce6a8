"""Join helpers that preserve parallelism when join keys are skewed."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, greatest

from parcelwatt.storage.checkpoints import materialize_counted

# For narrow rows (a few numbers and short codes), a hash table of this size takes about 100 MB.
MAX_BROADCAST_ROWS = 1_000_000
ROWS_PER_SALT = 10_000
# Using more salts than the cluster has cores replicates the other side without adding parallelism.
MAX_SALTS = 20_000


def force_reshuffle(df: DataFrame, *keys: str) -> DataFrame:
    """Force the next join or aggregation on ``keys`` to shuffle, even if ``df`` is already partitioned by them.

    ``greatest(k, k)`` leaves values unchanged but hides the existing partitioning from Spark.
    """
    return df.withColumns({key: greatest(key, key) for key in keys})


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup`` with one row per key.

    Spark broadcasts the lookup if it is small at runtime, and otherwise splits the skewed partitions
    of ``df``. Splitting requires that both sides come directly from a shuffle, which is not true of a
    freshly aggregated lookup, and that the next step does not rely on the join's partitioning:
    call ``force_reshuffle`` on the result before grouping it by the same keys.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.join(force_reshuffle(lookup, *keys), keys, how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_task: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a sort-merge inner join, salting skewed keys into buckets of about ``rows_per_task`` rows.

    Spark detects skew by compressed size, so it misses large groups of near-identical rows that are
    expensive to process. This join counts rows per key first. Rows with a skewed key are distributed
    across several salts, and the matching rows on the other side are replicated for each salt.
    """
    keys = list(keys)
    tagged_keys = union_all(
        [left.selectExpr(*keys, "1 AS a"), right.selectExpr(*keys, "1 AS b")]
    )
    salt_counts = [
        f"int(least(ceil(count({side}) / {rows_per_task}), {MAX_SALTS})) AS _{side}_salts"
        for side in "ab"
    ]
    skewed_keys, n_skewed_keys = materialize_counted(
        tagged_keys.groupBy(keys)
        .agg(*map(expr, salt_counts))
        .filter("greatest(_a_salts, _b_salts) > 1")
    )
    if not n_skewed_keys:
        return left.join(right.hint("merge"), keys)

    def add_salts(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        with_salt_counts = df.join(
            broadcast_if_small(skewed_keys, n_skewed_keys), keys, "left"
        )
        return with_salt_counts.selectExpr(
            "*",
            f"pmod(hash(*), greatest(_{this_side}_salts, 1)) AS _{this_side}_salt",
            f"explode(sequence(0, greatest(_{other_side}_salts, 1) - 1)) AS _{other_side}_salt",
        ).drop("_a_salts", "_b_salts")

    salt_columns = ["_a_salt", "_b_salt"]
    joined = add_salts(left, "a", "b").join(
        add_salts(right, "b", "a").hint("merge"), keys + salt_columns
    )
    return joined.drop(*salt_columns)


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``df`` with a semi join to ``keys``, a DataFrame of distinct join keys."""
    return join_lookup(df, keys, keys.columns, "left_semi").select(df.columns)


def get_common_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of ``key`` present in both DataFrames."""
    tagged_keys = left.selectExpr(key, "1 AS _side").union(
        right.selectExpr(key, "2 AS _side")
    )
    side_masks = tagged_keys.groupBy(key).agg(expr("bit_or(_side) AS _sides"))
    return side_masks.filter(f"_sides = 3 AND {key} IS NOT NULL").select(key)


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``n_rows`` is at most ``MAX_BROADCAST_ROWS``. Assumes narrow rows."""
    return broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table and add a broadcast hint if it is small.

    Without the hint, Spark would only discover the size after shuffling the large side of the join.
    """
    return broadcast_if_small(*materialize_counted(df))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
