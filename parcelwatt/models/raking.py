"""Iterative proportional fitting of the archetype pool to each ZIP's vintage and size marginals."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from parcelwatt.functions.text import literal
from parcelwatt.operators.match_rules import (
    AREA,
    DEFAULT_RULES,
    VINTAGE,
    MatchKey,
    MatchRules,
)
from parcelwatt.session import on_all_cores

N_ITERATIONS = 20


def rake(
    homes: DataFrame,
    pool: DataFrame,
    n_iter: int = N_ITERATIONS,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute ``cell_weight`` per ZIP for each (vintage, size) pair present in both the ZIP and the pool.

    Each iteration scales the cells to the ZIP's home counts by vintage, then by size. Homes and
    pool are first aggregated into one small matrix per ZIP, so all iterations run in a single
    expression instead of requiring two shuffles each.
    """
    vintages = rules.labels[VINTAGE]
    areas = rules.labels[AREA]
    pool_counts = (
        pool.filter(col(VINTAGE.archetype).isin(vintages))
        .filter(col(AREA.archetype).isin(areas))
        .groupBy(AREA.archetype, VINTAGE.archetype)
        .count()
    )
    cell_counts = {(area, vintage): n for area, vintage, n in pool_counts.collect()}
    pool_matrix = _array_sql(
        _array_sql(f"{cell_counts.get((area, vintage), 0)}L" for vintage in vintages)
        for area in areas
    )
    initial_matrix = f"""zip_with({pool_matrix}, per_area, (cells, a) ->
        zip_with(cells, per_vintage, (n, v) -> IF(a > 0 AND v > 0, double(n), 0D)))"""
    # Each half iteration transposes the matrix and scales its rows, alternating vintages and sizes.
    transposed_matrix = (
        "transform(matrix[0], (unused, j) -> transform(matrix, cells -> cells[j]))"
    )
    raked_matrix = f"""aggregate(array_repeat(0, {n_iter}), {initial_matrix}, (swept, unused) ->
        aggregate(array(per_vintage, per_area), swept, (matrix, targets) ->
            zip_with({transposed_matrix}, targets, (cells, target) ->
                aggregate(cells, 0D, (total, w) -> total + w, total ->
                    transform(cells, w -> IF(w = 0, 0D, w * target / total))))))"""
    return (
        homes.filter("zip IS NOT NULL")
        .groupBy("zip")
        .agg(
            _target_marginals(VINTAGE, vintages).alias("per_vintage"),
            _target_marginals(AREA, areas).alias("per_area"),
        )
        .transform(on_all_cores, "zip")
        .selectExpr("zip", f"posexplode({raked_matrix}) AS (a, weights)")
        .selectExpr("zip", "a", "posexplode(weights) AS (v, cell_weight)")
        .filter("cell_weight > 0")
        .selectExpr(
            "zip",
            f"{_array_sql(map(literal, vintages))}[v] AS vintage",
            f"{_array_sql(map(literal, areas))}[a] AS area_bin",
            f"{pool_matrix}[a][v] AS n_archetypes",
            "cell_weight",
        )
    )


def _target_marginals(key: MatchKey, labels: Iterable[str]) -> Column:
    return expr(
        _array_sql(f"count_if({key.home} = {literal(label)})" for label in labels)
    )


def _array_sql(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"
