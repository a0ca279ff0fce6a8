import random

import numpy as np
import pytest

from parcelwatt.llm.jaccard_join import JaccardJoin
from parcelwatt.llm.minhash import Banding
from tests.llm.corpus import edge_case_rows, documents, generate_text
from tests.support import assert_same_rows, final_plan, tuples


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_jaccard_join(rows) -> list[tuple]:
    """Compare all pairs and return each row's ID, the minimum ID in its connected component, and its degree."""
    shingle_sets = [shingles(text) for _, text in rows]

    def is_similar(a: set, b: set) -> bool:
        return 4 * max(len(a), len(b)) <= 5 * min(len(a), len(b)) and 9 * len(
            a & b
        ) >= 4 * (len(a) + len(b))

    neighbors = [
        {j for j, b in enumerate(shingle_sets) if i != j and is_similar(a, b)}
        for i, a in enumerate(shingle_sets)
    ]
    result = []
    for node, (doc_id, _) in enumerate(rows):
        component = {node}
        while (
            frontier := set().union(*(neighbors[member] for member in component))
            - component
        ):
            component |= frontier
        result.append(
            (
                doc_id,
                min({rows[member][0] for member in component} - {None}, default=None),
                len(neighbors[node]),
            )
        )
    return result


def numbered_words(start: int, stop: int) -> str:
    return " ".join(f"n{number}" for number in range(start, stop))


def test_band_collision_rate_matches_expected_recall():
    assert Banding.for_recall(0.8, 0.9999, 128) == Banding(n_bands=24, n_rows=5)
    banding = Banding.for_recall(0.8, 0.9, 128)
    rng = np.random.default_rng(0)
    hashes = rng.integers(1 << 64, size=(4000, 100), dtype=np.uint64)
    for shift, similarity in ((10, 0.8), (25, 0.5)):
        collisions = (
            banding.band_hashes(list(hashes[:, shift:]))
            == banding.band_hashes(list(hashes[:, :-shift]))
        ).any(axis=1)
        assert collisions.mean() == pytest.approx(banding.recall(similarity), abs=0.02)


@pytest.mark.parametrize("block_nodes", [12, 2048])
def test_matches_all_pairs_reference_across_block_sizes(
    spark, like_a_cluster, block_nodes
):
    rng, rows = random.Random(2), []
    for doc_id in range(200):
        words = generate_text(0 if doc_id % 3 == 0 else rng.randrange(40), 120).split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words)))
    rows += [
        (300 - step, numbered_words(8 * step, 8 * step + 100)) for step in range(30)
    ]
    rows += [
        (400, "Two words"),
        (401, "two\nWORDS"),
        (402, "two"),
        (None, rows[1][1]),
        *edge_case_rows(),
    ]
    clusters_df = JaccardJoin.prepare(
        documents(spark, rows), block_nodes=block_nodes
    ).classes()
    assert_same_rows(
        tuples(clusters_df, "doc.doc_id", "leader.doc_id", "n_links"),
        reference_jaccard_join(rows),
    )


def test_large_near_duplicate_group_counts_links_using_cliques(spark):
    rng, rows = random.Random(3), []
    for doc_id in range(300):
        words = generate_text(1, 150).split()
        for _ in range(1 if doc_id % 20 else rng.randint(2, 4)):
            words[rng.randrange(len(words))] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words)))
    rows += rows[::9]
    join = JaccardJoin.prepare(documents(spark, rows), block_nodes=12)
    assert join.candidates.filter("clique IS NOT NULL").count() > 240
    assert_same_rows(
        tuples(join.classes(), "doc.doc_id", "leader.doc_id", "n_links"),
        reference_jaccard_join(rows),
    )


def test_threshold_is_inclusive_and_one_row_per_cluster_is_kept(spark):
    full_text = numbered_words(0, 54)
    rows = [
        (3, full_text),
        (3, full_text),
        (8, full_text),
        (5, numbered_words(0, 44)),
        (1, numbered_words(11, 54)),
    ]
    docs = documents(spark, [*rows, (None, None), (None, None), (9, "")])
    join = JaccardJoin.prepare(docs)
    assert tuples(join.pairs()) == [(3, 5, 0.8)]
    deduped_df = join.leading_rows()
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(tuples(deduped_df, "doc_id", "text"), [rows[4], rows[0], (9, "")])


def test_empty_input(spark):
    assert JaccardJoin.prepare(documents(spark, [])).leading_rows().count() == 0


def test_texts_are_shuffled_once_to_join_dedup_results(spark, like_a_cluster):
    plan = final_plan(
        JaccardJoin.prepare(documents(spark, [(1, "a"), (2, "a")])).leading_rows()
    )
    assert "cast(doc#" not in plan and plan.count("Exchange hashpartitioning") == 2
