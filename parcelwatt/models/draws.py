"""Uncertainty in each ZIP's modelled annual energy due to random archetype sampling.

A home's usable candidates are those in its tier that have a load profile. Each home is assumed to
sample one of them, uniformly and independently.
"""

import sys
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    collect_list,
    count,
    expr,
    posexplode,
    sort_array,
    sqrt,
    var_pop,
)

from parcelwatt.defaults import SEED
from parcelwatt.operators.archetypes import candidate_groups, number_candidates
from parcelwatt.operators.match_rules import DEFAULT_RULES, MatchRules
from parcelwatt.operators.profiles import compute_annual_energy
from parcelwatt.storage.checkpoints import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# With 500 resamples, the probability that a quantile has a rank error of 0.1 is below 1 in 100,000.
REDRAWS = 500
HOMES_PER_LOT = 2000
CANDIDATES_PER_LIST = 2000


def usable_candidates(
    pool: DataFrame, profiles: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Return ``group_id``, ``bldg_id`` and annual ``energy`` for candidates that have a profile."""
    return candidate_groups(pool, rules).join(
        compute_annual_energy(profiles), "bldg_id"
    )


def expected_energy(matched: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of each ZIP's energy over all possible assignments."""
    return (
        _with_moments(matched, candidates)
        .groupBy("zip")
        .agg(
            count("n_usable").alias("n_homes"),
            expr("count_if(n_usable IS NULL) AS n_left_out"),
            F.sum("mean").alias("expected_kwh"),
            sqrt(F.sum("variance")).alias("stddev_kwh"),
        )
        .filter("n_homes > 0")
    )


def energy_quantiles(
    matched: DataFrame,
    candidates: DataFrame,
    levels: Mapping[str, float],
    seed: int = SEED,
    n_resamples: int = REDRAWS,
) -> DataFrame:
    """Estimate each ZIP's energy quantiles by Monte Carlo, with one column per entry in ``levels``.

    Each ZIP is resampled ``n_resamples`` times. Homes are aggregated by ZIP and candidate group and
    sampled together, which avoids a row per home and resample. Results are deterministic for a given seed.
    """
    candidates = materialize(candidates)
    homes = _with_moments(matched, candidates).filter("n_usable IS NOT NULL")
    group_counts = materialize(
        homes.groupBy("zip", "group_id", "n_usable").agg(count("*").alias("n_homes"))
    )
    chunks = group_counts.selectExpr(
        "*", f"explode(sequence(0, n_homes - 1, {HOMES_PER_LOT})) AS skipped"
    ).selectExpr(
        "zip",
        "group_id",
        "n_usable",
        f"least(n_homes - skipped, {HOMES_PER_LOT}) AS n_homes",
        f"shiftrightunsigned(xxhash64({int(seed)}L, zip, group_id, skipped), 1) AS seed",
    )
    resampled = (
        chunks.join(_energy_lists(candidates), "group_id")
        .hint("rebalance", "zip")
        .sortWithinPartitions("zip")
        .mapInArrow(
            lambda batches: _resample_batches(batches, n_resamples),
            "zip string, totals array<double>",
        )
        .select("zip", posexplode("totals").alias("redraw", "total"))
        .groupBy("zip", "redraw")
        .agg(F.sum("total").alias("total"))
    )
    totals = sort_array(collect_list("total"))
    # Round to remove floating-point differences caused by summation order.
    quantiles = [
        F.round(totals[min(int(p * n_resamples), n_resamples - 1)], 6).alias(name)
        for name, p in levels.items()
    ]
    zip_counts = group_counts.groupBy("zip").agg(F.sum("n_homes").alias("n_homes"))
    return zip_counts.join(resampled.groupBy("zip").agg(*quantiles), "zip")


def _with_moments(matched: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add each home's number of usable candidates and the mean and variance of their energy."""
    group_stats = candidates.groupBy("group_id").agg(
        count("*").alias("n_usable"),
        avg("energy").alias("mean"),
        var_pop("energy").alias("variance"),
    )
    homes = matched.filter("zip IS NOT NULL").select("zip", "group_id")
    return homes.join(broadcast(group_stats), "group_id", "left")


def _energy_lists(candidates: DataFrame) -> DataFrame:
    """Collect each group's ``energies`` into bounded-size arrays, each starting at offset ``first``."""
    offset = expr(
        f"(candidate_no - 1) DIV {CANDIDATES_PER_LIST} * {CANDIDATES_PER_LIST} AS first"
    )
    energies = expr(
        "sort_array(collect_list(struct(candidate_no, energy))).energy AS energies"
    )
    return number_candidates(candidates).groupBy("group_id", offset).agg(energies)


def _resample_batches(
    batches: Iterator[pa.RecordBatch], n_resamples: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial energy totals per ZIP and resample.

    A chunk of homes samples the same indices for every candidate array it is joined to, and each
    row sums only the samples that fall within its own array.
    """
    for batch in batches:
        totals = {}
        for chunk, energy_list in zip(
            batch.drop_columns("energies").to_pylist(), batch["energies"], strict=True
        ):
            indices = np.random.default_rng(chunk["seed"]).integers(
                chunk["n_usable"], size=(n_resamples, chunk["n_homes"])
            )
            energies = np.concatenate([[0], energy_list.values, [0]]).take(
                indices - chunk["first"] + 1, mode="clip"
            )
            totals[chunk["zip"]] = totals.get(chunk["zip"], 0) + energies.sum(axis=1)
        if totals:
            yield pa.record_batch(
                {"zip": list(totals), "totals": list(totals.values())}
            )
