"""Self-join a corpus on the Jaccard similarity of word n-grams.

1. Documents with identical n-gram sets collapse into one *node*, so exact duplicates add no further work.
2. MinHash LSH band hashes are shuffled. Nodes that share a band hash (a *bucket*) are candidates.
3. Candidates are partitioned into size-bounded *blocks*, co-locating nodes of the same bucket. A *tile* is
   a single block or a pair of blocks that share a bucket. Each candidate pair is compared in exactly one
   tile, and large buckets are split across as many tiles as needed.
4. Each tile verifies its candidate pairs against their full n-gram sets. Pairs are never shuffled: for each
   node, a tile emits the number of *links* (verified matches) and one node it is connected to.
5. A near-duplicate group that spans several blocks is compared with its consensus n-gram set. By the
   triangle inequality, nodes within half the maximum Jaccard distance of the consensus are all linked and
   form a *clique*. Tiles between blocks of the same clique are skipped, which keeps the cost linear for
   very large groups of near duplicates.

Null texts and texts without words have the empty set, so they match each other and nothing else. Every
row counts as a document, so duplicate rows are linked to each other. See ``minhash.ngram_sets`` for
tokenization and the handling of short texts.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from parcelwatt.llm.arrays import (
    expand_counts,
    flatten_lists,
    counts_to_offsets,
    run_start_mask,
)
from parcelwatt.llm.minhash import Banding, ngram_sets, overlaps
from parcelwatt.llm.tables import (
    DOC_KEY_TYPE,
    arrow_schema,
    keyed_rows,
    keyed_texts,
    map_batches,
    store,
    materialize_with_metrics,
)
from parcelwatt.llm.texts import as_bytes, iter_chunks, text_slices
from parcelwatt.operators.graph import connected_components
from parcelwatt.operators.joins import broadcast_if_small, join_lookup
from parcelwatt.operators.ranking import compute_running_totals, top_n_per_key

NGRAM_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9999
MAX_HASHES = 128
BLOCK_NODES = 2048

# A node takes one slot in its block, plus one more per this many n-grams.
_NGRAMS_PER_PLACE = 512
# Texts sampled to build a consensus set. The consensus never affects the links; a better one skips more tiles.
_CONSENSUS_SAMPLE_SIZE = 15

# Left and right row indices within a tile, and their similarity matrix (0 for unlinked pairs).
Links = tuple[np.ndarray, np.ndarray, np.ndarray]
TileReporter = Callable[[pa.Table, Iterator[Links]], list]


@dataclass(frozen=True)
class JaccardJoin:
    """A prepared similarity self-join of ``docs``.

    ``members`` has one row per document and ``nodes`` one per distinct n-gram set. ``candidates`` and
    ``texts`` have one row per node that shares a bucket with another node.
    """

    docs: DataFrame
    members: DataFrame
    nodes: DataFrame
    candidates: DataFrame
    texts: DataFrame
    n_words: int
    threshold: float

    @classmethod
    def prepare(
        cls,
        docs: DataFrame,
        n_words: int = NGRAM_WORDS,
        threshold: float = THRESHOLD,
        recall: float = RECALL,
        max_hashes: int = MAX_HASHES,
        block_nodes: int = BLOCK_NODES,
    ) -> "JaccardJoin":
        """Generate LSH candidates so that a pair exactly at ``threshold`` is found with probability ``recall``."""
        banding = Banding.for_recall(threshold, recall, max_hashes)
        schema = (
            f"doc {DOC_KEY_TYPE}, set_hash binary, size bigint, buckets array<bigint>"
        )
        sketches = store(
            map_batches(keyed_texts(docs), _compute_sketches, schema, n_words, banding)
        )
        distinct_sets = sketches.groupBy("set_hash").agg(
            _lowest("doc"),
            count("*").alias("copies"),
            *(first(name).alias(name) for name in ("size", "buckets")),
        )
        nodes = store(distinct_sets.withColumn("node", monotonically_increasing_id()))
        lsh_hits = store(_find_candidate_nodes(nodes))
        texts = store(
            keyed_texts(docs)
            .dropDuplicates(["doc"])
            .join(lsh_hits, "doc")
            .select("node", "mate", "text")
        )
        candidates = _assign_blocks(
            _with_cliques(lsh_hits, texts, n_words, threshold, block_nodes), block_nodes
        )
        return cls(
            docs,
            sketches.select("doc", "set_hash"),
            nodes,
            candidates,
            texts,
            n_words,
            threshold,
        )

    def classes(self) -> DataFrame:
        """Return each row's ``doc``, its ``n_links`` to other rows, and the ``leader`` of its class.

        A class is a connected component of the similarity graph. Its leader is the ``doc`` with the
        lowest id, with nulls last and ties broken by text hash.
        """
        tile_links = self._verify(
            self.candidates, _summarize_tile, "node bigint, root bigint, n_links bigint"
        )
        all_links = store(tile_links).unionByName(
            store(_implied_links(self.candidates))
        )
        linked_nodes = (
            all_links.groupBy("node")
            .agg(F.sum("n_links").alias("n_links"))
            .join(self.nodes.select("node", "set_hash", "doc"), "node")
            .join(
                connected_components(all_links.select("node", "root")), "node", "left"
            )
        )
        linked_nodes = store(linked_nodes.withColumn("root", coalesce("root", "node")))
        leaders = linked_nodes.groupBy("root").agg(_lowest("leader"))
        with_leaders = join_lookup(linked_nodes, leaders, "root").select(
            "set_hash", "leader", "n_links"
        )
        classes_by_set = self.nodes.join(with_leaders, "set_hash", "left").selectExpr(
            "set_hash",
            "coalesce(leader, doc) AS leader",
            "copies - 1 + coalesce(n_links, 0) AS n_links",
        )
        return join_lookup(self.members, classes_by_set, "set_hash").select(
            "doc", "leader", "n_links"
        )

    def pairs(self) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``similarity`` once per linked pair of distinct n-gram sets.

        Each set is identified by its lowest document id. The output grows quadratically with the size
        of a near-duplicate group.
        """
        without_cliques = self.candidates.withColumn("clique", lit(None).cast("bigint"))
        pairs = self._verify(
            without_cliques,
            _list_pairs,
            f"a {DOC_KEY_TYPE}, b {DOC_KEY_TYPE}, similarity double",
        )
        return pairs.selectExpr(
            "least(a, b).doc_id AS left_id",
            "greatest(a, b).doc_id AS right_id",
            "similarity",
        )

    def leading_rows(self) -> DataFrame:
        """Deduplicate ``docs`` to each class's leader row, unchanged and returned once even if it repeats."""
        leaders = store(self.classes().filter("doc = leader").select("doc"))
        other_columns = col("row").dropFields("text").cast("string")
        deduplicated = top_n_per_key(
            keyed_rows(self.docs), ["doc"], [xxhash64(other_columns)]
        )
        return deduplicated.join(leaders.distinct(), "doc", "left_semi").select("row.*")

    def _verify(
        self, candidates: DataFrame, reporter: TileReporter, schema: str
    ) -> DataFrame:
        n_words = self.n_words
        threshold = self.threshold
        pa_schema = arrow_schema(schema)

        def verify(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("block")
            return pa.table(
                reporter(
                    tile, _verify_tile(tile, key[0] != key[1], n_words, threshold)
                ),
                schema=pa_schema,
            )

        tile_rows = (
            _with_partner_blocks(candidates)
            .join(self.texts.drop("mate"), "node")
            .withColumn("partner", explode("partners"))
            .withColumns(
                {"low": least("block", "partner"), "high": greatest("block", "partner")}
            )
        )
        return (
            tile_rows.drop("partners", "partner")
            .groupBy("low", "high")
            .applyInArrow(verify, schema)
        )


def _lowest(alias: str) -> Column:
    return min_by("doc", struct(isnull("doc.doc_id"), "doc")).alias(alias)


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], n_words: int, banding: Banding
) -> Iterator[tuple]:
    for chunk in iter_chunks(batches):
        sets = ngram_sets(as_bytes(chunk["text"]), n_words)
        sizes = np.array(list(map(len, sets)))
        non_empty_sets = [hashes for hashes in sets if len(hashes)]
        buckets = (
            banding.band_hashes(non_empty_sets).ravel()
            if non_empty_sets
            else np.empty(0, np.int64)
        )
        bucket_lists = pa.ListArray.from_arrays(
            counts_to_offsets(np.sign(sizes) * banding.n_bands), buckets
        )
        yield chunk["doc"], [
            xxh3_128_digest(hashes.tobytes()) for hashes in sets
        ], sizes, bucket_lists


def _find_candidate_nodes(nodes: DataFrame) -> DataFrame:
    """Return nodes that share an LSH bucket, with the shared ``buckets`` and their lowest node id (``mate``)."""
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    collisions = (
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("mate"), count("*").alias("n"))
        .filter("n > 1")
    )
    return (
        join_lookup(node_buckets, collisions, "bucket", "inner")
        .groupBy("node")
        .agg(F.min("mate").alias("mate"), collect_list("bucket").alias("buckets"))
        .join(
            nodes.selectExpr(
                "node", "doc", "copies", f"size + {_NGRAMS_PER_PLACE} AS weight"
            ),
            "node",
        )
    )


def _with_cliques(
    nodes: DataFrame, texts: DataFrame, n_words: int, threshold: float, block_nodes: int
) -> DataFrame:
    """Add ``clique``, set to ``mate`` for nodes near the consensus of a large ``mate`` group, otherwise null."""
    group_weights = nodes.groupBy("mate").agg(F.sum("weight").alias("weight"))
    large_groups = group_weights.filter(
        col("weight") > 2 * block_nodes * _NGRAMS_PER_PLACE
    ).select("mate")
    large_groups, metrics = materialize_with_metrics(large_groups, n=count("*"))
    if not metrics["n"]:
        return nodes.withColumn("clique", lit(None).cast("bigint"))
    group_texts = texts.join(broadcast_if_small(large_groups, metrics["n"]), "mate")
    sampled_texts = top_n_per_key(
        group_texts, ["mate"], ["node"], _CONSENSUS_SAMPLE_SIZE
    )
    group_samples = sampled_texts.groupBy("mate").agg(
        collect_list("text").alias("texts")
    )
    consensus_sets = store(
        map_batches(
            group_samples, _compute_consensus, "mate bigint, consensus binary", n_words
        )
    )
    joined = join_lookup(group_texts, consensus_sets, "mate", "inner")
    members = store(
        map_batches(
            joined,
            _check_consensus_similarity,
            "node bigint, clique bigint",
            n_words,
            threshold,
        )
    )
    return nodes.join(members, "node", "left")


def _compute_consensus(
    batches: Iterator[pa.RecordBatch], n_words: int
) -> Iterator[tuple]:
    for batch in batches:
        for group_id, texts in zip(batch["mate"], batch["texts"], strict=True):
            ngrams, counts = np.unique(
                np.concatenate(ngram_sets(as_bytes(texts.values), n_words)),
                return_counts=True,
            )
            yield [group_id], [ngrams[2 * counts > len(texts)].tobytes()]


def _check_consensus_similarity(
    batches: Iterator[pa.RecordBatch], n_words: int, threshold: float
) -> Iterator[tuple]:
    for chunk in iter_chunks(batches):
        is_similar = []
        for ngrams, raw in zip(
            ngram_sets(as_bytes(chunk["text"]), n_words),
            as_bytes(chunk["consensus"]),
            strict=True,
        ):
            consensus = np.frombuffer(raw, np.uint64)
            n_common = len(np.intersect1d(ngrams, consensus, assume_unique=True))
            is_similar.append(
                n_common / (len(ngrams) + len(consensus) - n_common)
                > (1 + threshold) / 2
            )
        yield chunk.select(["node", "mate"]).filter(is_similar).columns


def _assign_blocks(candidates: DataFrame, block_nodes: int) -> DataFrame:
    """Assign each node a ``block``, keeping ``clique`` only if the entire block is in the same clique.

    Sorting by ``mate`` and ``clique`` only reduces the number of tiles; any order yields the same links.
    """
    running_totals = compute_running_totals(
        candidates, [], ["mate", "clique", "node"], {"filled": col("weight")}
    )
    assigned = running_totals.withColumn(
        "block", expr(f"(filled - weight) DIV {block_nodes * _NGRAMS_PER_PLACE}")
    )
    clique_expr = "IF(count(clique) = count(*) AND min(clique) = max(clique), min(clique), NULL) AS clique"
    block_cliques = assigned.groupBy("block").agg(expr(clique_expr))
    return store(
        join_lookup(
            assigned.select("node", "doc", "copies", "buckets", "block"),
            block_cliques,
            "block",
        )
    )


def _with_partner_blocks(candidates: DataFrame) -> DataFrame:
    """Add ``partners``: the node's own block, plus every block outside its clique that shares a bucket with it."""
    node_buckets = candidates.select(
        "node", "block", "clique", explode("buckets").alias("bucket")
    )
    lookup = node_buckets.groupBy("bucket", col("clique").alias("theirs")).agg(
        collect_set("block").alias("blocks")
    )
    partner_blocks = (
        join_lookup(node_buckets, lookup, "bucket", "inner")
        .filter("(clique = theirs) IS NOT TRUE AND blocks != array(block)")
        .groupBy("node")
        .agg(flatten(collect_set("blocks")).alias("partners"))
    )
    partners = array_union(array("block"), coalesce("partners", array()))
    return candidates.join(partner_blocks, "node", "left").withColumn(
        "partners", partners
    )


def _implied_links(candidates: DataFrame) -> DataFrame:
    """Infer the roots and link counts for the skipped tiles between blocks of the same clique."""
    members = candidates.filter("clique IS NOT NULL")
    block_totals = members.groupBy("block").agg(F.sum("copies").alias("in_block"))
    clique_totals = members.groupBy("clique").agg(
        F.sum("copies").alias("in_clique"), F.min("node").alias("root")
    )
    with_totals = join_lookup(
        join_lookup(members, block_totals, "block"), clique_totals, "clique"
    )
    return with_totals.selectExpr("node", "root", "in_clique - in_block AS n_links")


def _verify_tile(
    tile: pa.Table, is_cross_block: bool, n_words: int, threshold: float
) -> Iterator[Links]:
    """Verify a tile's candidate pairs, one cluster of bucket-connected nodes at a time.

    ``tile`` must be sorted by block. Each link is emitted once.
    """
    texts = tile["text"].combine_chunks()
    blocks = tile["block"].to_numpy()
    sets = [
        hashes
        for rows in text_slices(texts)
        for hashes in ngram_sets(as_bytes(texts[rows]), n_words)
    ]
    sizes = np.array(list(map(len, sets)), np.int32)
    counts, buckets = flatten_lists(tile["buckets"])
    row_indices, buckets = expand_counts(counts)[0], buckets.to_numpy()
    _, first_indices, inverse = np.unique(
        buckets, return_index=True, return_inverse=True
    )
    cluster_ids = _connected_components(
        len(sets), row_indices, row_indices[first_indices][inverse]
    )
    buckets = np.split(buckets, counts_to_offsets(counts)[1:-1])

    order = np.argsort(cluster_ids, kind="stable")
    for rows in np.split(order, np.flatnonzero(run_start_mask(cluster_ids[order]))[1:]):
        if len(rows) > 1:
            n_left = (
                np.count_nonzero(blocks[rows] == blocks[0]) if is_cross_block else None
            )
            left, right = rows[:n_left], rows[n_left:]
            n_common = overlaps([sets[row] for row in rows], n_left)
            similarity = n_common / (sizes[left, None] + sizes[right] - n_common)
            is_linked = (overlaps([buckets[row] for row in rows], n_left) > 0) & (
                similarity >= threshold
            )
            similarity *= is_linked & (left[:, None] < right)
            yield left, right, similarity


def _summarize_tile(tile: pa.Table, clusters: Iterator[Links]) -> list:
    """Return each linked node, its component root within this tile, and its number of linked documents."""
    nodes = tile["node"].to_numpy()
    doc_counts = tile["copies"].to_numpy()
    root = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    for left, right, similarity in clusters:
        for row, is_linked in zip(left, similarity > 0, strict=True):
            if len(neighbors := right[is_linked]):
                n_links[row] += doc_counts[neighbors].sum()
                n_links[neighbors] += doc_counts[row]
                if (root[neighbors] != root[row]).any():
                    merge_mask = np.zeros(len(nodes), bool)
                    merge_mask[root[neighbors]] = True
                    root[merge_mask[root]] = root[row]
    min_node_ids = nodes.copy()
    np.minimum.at(min_node_ids, root, nodes)
    return [values[n_links > 0] for values in (nodes, min_node_ids[root], n_links)]


def _list_pairs(tile: pa.Table, clusters: Iterator[Links]) -> list:
    pairs = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for left, right, similarity in clusters:
        left_indices, right_indices = np.nonzero(similarity)
        pairs.append(
            (
                left[left_indices],
                right[right_indices],
                similarity[left_indices, right_indices],
            )
        )
    left_indices, right_indices, similarity = map(
        np.concatenate, zip(*pairs, strict=True)
    )
    return [tile["doc"].take(left_indices), tile["doc"].take(right_indices), similarity]


def _connected_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the lowest node id in its component, given edges between ``src`` and ``dst``."""
    root = np.arange(n_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root
