"""Tests for bin labels, match tiers and archetype sampling."""

from collections import Counter

import pytest

from parcelwatt.functions import vocabulary
from parcelwatt.operators import archetypes
from parcelwatt.operators.match_rules import MATCH_KEYS
from tests.support import make_df, tuples

HOMES_SCHEMA = """prop_id bigint, vintage string, num_floors int, area_bin string, foundation_type string,
           roof_material string"""
POOL_SCHEMA = "bldg_id bigint, " + ", ".join(
    f"{key.archetype} string" for key in MATCH_KEYS
)


@pytest.mark.parametrize(
    ("bins", "expected"),
    [
        (
            vocabulary.VINTAGES,
            {
                1939: "<1940",
                1940: "1940s",
                2009: "2000s",
                2010: "2010s",
                2023: "2010s",
                None: None,
            },
        ),
        (
            vocabulary.AREA_BINS,
            {
                -1: "0-499",
                499: "0-499",
                500: "500-749",
                750: "750-999",
                1000: "1000-1499",
            }
            | {2999: "2500-2999", 3000: "3000-3999", 5999: "3000-3999", 6000: "4000+"},
        ),
    ],
)
def test_bin_edges(spark, bins, expected):
    values_df = make_df(spark, "x int", [(x,) for x in expected])
    assert (
        dict(values_df.select("x", vocabulary.bin_label("x", bins)).collect())
        == expected
    )


def test_assignment_covers_each_tier_and_null_keys_never_match(spark):
    pool = [
        (1, "1990s", "1", "0-499", "Slab", "Tile, all"),
        (2, "1990s", "1", "0-499", "Ambient", None),
        (3, "1990s", "01", "750-999", "Slab", "Tile, all"),
        (4, None, "1", "0-499", "Slab", "Tile, all"),
    ]
    homes = [
        (1, "1990s", 1, "0-499", "Slab", "Tile, all"),
        (2, "1990s", 1, "0-499", "Ambient", "Tile, all"),
        (3, "1990s", 1, "0-499", "Ambient", None),
        (4, "1990s", 1, "0-499", None, None),
        (5, "1990s", 1, "750-999", "Slab", "Tile, all"),
        (6, "1990s", 1, "4000+", "Slab", "Tile, all"),
        (7, "1950s", 1, "0-499", "Slab", "Tile, all"),
    ]
    rows = sorted(
        archetypes.assign_archetypes(
            make_df(spark, HOMES_SCHEMA, homes), make_df(spark, POOL_SCHEMA, pool)
        ).collect()
    )
    candidates = [{1}, {1}, {2}, {1, 2}, {3}, {1, 2, 3}]
    for tier, (row, expected) in enumerate(zip(rows, candidates, strict=False), 1):
        assert (row.tier, row.n_candidates) == (tier, len(expected))
        assert row.selected_bldg_id in expected
    assert rows[6][-3:] == (None, 0, None)


def test_sampling_is_uniform_and_depends_only_on_seed(spark, like_a_cluster):
    homes_df = make_df(
        spark, HOMES_SCHEMA, [(n, "1990s", 1, None, None, None) for n in range(4000)]
    )
    pool_df = make_df(
        spark,
        POOL_SCHEMA,
        [(n * n, "1990s", None, None, None, None) for n in range(20)],
    )

    def collect_assignments(homes_df, pool_df, seed):
        return tuples(
            archetypes.assign_archetypes(homes_df, pool_df, seed),
            "prop_id",
            "selected_bldg_id",
        )

    assignments = collect_assignments(homes_df, pool_df, 1)
    counts = Counter(bldg_id for _, bldg_id in assignments)
    assert len(counts) == 20
    assert all(140 < count < 260 for count in counts.values())
    assert (
        collect_assignments(homes_df.repartition(7), pool_df.repartition(3), 1)
        == assignments
    )
    assert collect_assignments(homes_df, pool_df, 2) != assignments


def test_nearest_by_area_breaks_ties_by_id_across_smaller_and_larger_archetypes(spark):
    sqft_by_id = {9: 900.0, 8: 900.0, 7: 900.0, 6: 900.0, 5: 1100.0, 4: 5000.0, 3: None}
    pool_df = make_df(
        spark,
        "bldg_id bigint, in_vintage string, in_sqft double",
        [(bldg_id, "1990s", sqft) for bldg_id, sqft in sqft_by_id.items()]
        + [(1, "1950s", 10.0)],
    )
    homes_df = make_df(
        spark,
        "prop_id bigint, vintage string, main_area bigint",
        [(1, "1990s", 1000), (2, "1990s", 5000), (3, "1950s", 0), (4, "2010s", 900)],
    )
    assert tuples(archetypes.nearest_by_area(homes_df, pool_df)) == [
        (1, 1, 5, 100.0),
        (1, 2, 6, 100.0),
        (1, 3, 7, 100.0),
        (2, 1, 4, 0.0),
        (2, 2, 5, 3900.0),
        (2, 3, 6, 4100.0),
        (3, 1, 1, 10.0),
    ]
