"""Near-duplicate document clustering using MinHash LSH buckets and star-shaped candidate edges.

1. Documents with identical shingle sets are collapsed into the one with the smallest id.
2. Every member of a bucket is compared with the bucket's centre. This produces one pair per member,
   regardless of bucket size.
3. Two members may be similar even if neither matches the centre. If a bucket still spans more than
   one connected component, its members go through an exact prefix filter, which pairs them only
   across components and only if they share a shingle that is rare among them.

Every edge is verified on the full shingle sets, so there are no false positives. A true edge is missed
only if its two documents share no bucket, with probability at most about `minhash.FALSE_NEGATIVE_RATE`.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinemart.llm.minhash import iter_shingle_sets, shingles, compute_sketches
from dinemart.llm.words import CHUNK_BYTES, sanitize_text
from dinemart.operators.graph import connected_components
from dinemart.operators.joins import broadcast_if_small, skew_join
from dinemart.operators.ranking import first_per_group
from dinemart.session import materialize_as_table

# Approximate number of edges each task contracts in memory before the distributed connected components step.
LINKS_PER_TASK = 500_000

_BROADCAST_BYTES = 16 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their `shingle_words`-word shingle sets is at least `threshold`."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"expected at least one word, and a threshold above 0 and up to 1, got {self}"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that pairs exactly at the threshold are not lost to rounding."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    `component_id` is the smallest id in the connected component, and that document is kept. A text that
    is null or has no words matches nothing. Neither does a row with a null id, which is kept and has
    no component. Rows that share an id are treated as one document with the edges of all its texts.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    collapsed = _collapse_identical_sets(
        materialize_as_table(
            compute_sketches(texts, config.shingle_words, config.threshold)
        )
    )
    star_edges = materialize_as_table(_pair_with_bucket_centres(collapsed))
    candidate_texts = _join_texts(
        texts,
        star_edges.select(F.explode(F.array("doc_id", "partner")).alias("doc_id")),
    )
    candidate_texts = materialize_as_table(
        candidate_texts.distinct().withColumn("bytes", F.octet_length("text"))
    )

    roots = _find_components(
        _verify_candidate_pairs(
            star_edges, candidate_texts, config, together=["doc_id"]
        )
    )
    unresolved_texts = _join_texts(
        candidate_texts, _find_unresolved_members(star_edges, roots)
    )
    cross_pairs = materialize_as_table(
        _find_cross_component_candidates(unresolved_texts, config)
    )
    if not cross_pairs.isEmpty():
        roots = _find_components(
            roots.union(
                _verify_candidate_pairs(
                    cross_pairs, candidate_texts, config, together=["doc_id", "partner"]
                )
            )
        )

    component = F.coalesce("root", "stand_in", "doc_id")
    return skew_join(
        collapsed, roots.toDF("stand_in", "root"), ["stand_in"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop near duplicates, preserving all columns. Among rows sharing an id, keep the one whose text sorts first."""
    groups = find_near_duplicate_groups(docs, config).filter(
        F.col("doc_id").isNotNull()
    )
    id_stats = groups.groupBy("doc_id").agg(
        F.every("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicate_ids = materialize_as_table(
        id_stats.filter(~F.col("kept") | (F.col("rows") > 1))
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select("doc_id"), _BROADCAST_BYTES)
        return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)

    unique_docs = filter_by_ids(duplicate_ids, "left_anti")
    repeated_ids = duplicate_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = filter_by_ids(repeated_ids, "left_semi").select(
        "doc_id", F.struct("*").alias("row")
    )
    return unique_docs.union(
        first_per_group(
            repeated_docs, ["doc_id"], [F.col("row.text").asc_nulls_last()]
        ).select("row.*")
    )


def _collapse_identical_sets(sketches: DataFrame) -> DataFrame:
    """Set `stand_in` to the canonical (smallest) id for each shingle set. Only canonical rows keep their `buckets`."""
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    fingerprint_stats = (
        sketches.filter(is_eligible)
        .groupBy("fingerprint")
        .agg(F.min("doc_id"), F.count("*"))
    )
    shared_fingerprints = fingerprint_stats.toDF(
        "fingerprint", "least", "members"
    ).filter(F.col("members") > 1)
    canonical_id = F.when(is_eligible, F.coalesce("least", "doc_id"))
    buckets = F.when(canonical_id == F.col("doc_id"), F.col("buckets")).alias("buckets")
    joined = skew_join(sketches, shared_fingerprints, ["fingerprint"], "left")
    return materialize_as_table(
        joined.select("doc_id", "n_shingles", canonical_id.alias("stand_in"), buckets)
    )


def _pair_with_bucket_centres(collapsed: DataFrame) -> DataFrame:
    """Pair each non-centre member (`doc_id`) of a `bucket` with the bucket's centre (`partner`).

    The centre is the member whose shared buckets have the largest total size. This selects the most
    representative document of a large cluster, not an outlier that only quotes the cluster's common passage.
    """
    members = collapsed.select("doc_id", F.explode("buckets").alias("bucket"))
    shared_buckets = members.groupBy("bucket").count().filter(F.col("count") > 1)
    total_bucket_size = (
        F.sum("count").over(Window.partitionBy("doc_id")).alias("company")
    )
    members = materialize_as_table(
        skew_join(members, shared_buckets, ["bucket"]).select(
            "bucket", "doc_id", total_bucket_size
        )
    )
    centres = members.groupBy("bucket").agg(
        F.min(F.struct(-F.col("company"), "doc_id"))["doc_id"].alias("partner")
    )
    return skew_join(members.drop("company"), centres, ["bucket"]).filter(
        F.col("doc_id") != F.col("partner")
    )


def _join_texts(texts: DataFrame, selected_docs: DataFrame) -> DataFrame:
    """Join distinct `selected_docs` to their texts. Texts are shuffled only if the selection is too large to broadcast."""
    return texts.join(
        broadcast_if_small(
            materialize_as_table(selected_docs.distinct()), _BROADCAST_BYTES
        ),
        "doc_id",
    )


def _verify_candidate_pairs(
    pairs: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    together: Sequence[str],
) -> DataFrame:
    """Return the (`doc_id`, `partner`) pairs whose exact Jaccard similarity meets the threshold.

    Pairs are hash-partitioned into tiles on the `together` columns, and each text is sent to a tile only once.
    """
    numerator, denominator = config.ratio

    def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return overlap * denominator >= numerator * (len(left) + len(right) - overlap)

    def verify_tile(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_pylist()
        sets_by_id = defaultdict(list)
        for doc_id, shingle_set in zip(
            ids, iter_shingle_sets(tile["text"].combine_chunks(), config.shingle_words)
        ):
            sets_by_id[doc_id].append(shingle_set)
        edges = [
            (doc_id, partner)
            for doc_id, partners in zip(ids, tile["partners"].to_pylist())
            for partner in partners
            if any(
                is_similar(left, right)
                for left in sets_by_id[doc_id]
                for right in sets_by_id[partner]
            )
        ]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["doc_id", "partner"]
        )

    pair_count = pairs.agg(
        F.approx_count_distinct(F.xxhash64("doc_id", "partner"))
    ).first()[0]
    num_tiles = 1 + int(
        pair_count * (texts.agg(F.avg("bytes")).first()[0] or 0) // CHUNK_BYTES
    )
    tiled_pairs = pairs.select(
        F.pmod(F.xxhash64(*together), F.lit(num_tiles)).alias("tile"),
        "doc_id",
        "partner",
    )
    tile_docs = tiled_pairs.union(tiled_pairs.select("tile", "partner", F.lit(None)))
    tile_docs = tile_docs.groupBy("tile", "doc_id").agg(
        F.collect_set("partner").alias("partners")
    )
    tile_texts = texts.select("doc_id", "text").join(tile_docs, "doc_id")
    return tile_texts.groupBy("tile").applyInArrow(
        verify_tile, "doc_id long, partner long"
    )


def _find_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `root` from `connected_components`, contracting edges per task first to save iterations."""
    edges = materialize_as_table(edges.toDF("node", "root"))
    num_partitions = max(math.ceil(edges.count() / LINKS_PER_TASK), 1)
    return connected_components(
        edges.repartition(num_partitions).mapInArrow(
            _contract_local_components, "node long, root long"
        )
    )


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each node to the smallest node in its local component."""
    edges = [np.column_stack([batch["node"], batch["root"]]) for batch in batches]
    if not edges:
        return
    nodes, endpoints = np.unique(np.concatenate(edges), return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    root = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    yield pa.record_batch({"node": nodes, "root": nodes[root]})


def _find_unresolved_members(star_edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return `doc_id` and `component` of non-centre members, for buckets where they span multiple components."""
    members = star_edges.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    members = members.select(
        "bucket", "doc_id", F.coalesce("root", "doc_id").alias("component")
    )
    mixed_buckets = (
        members.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    return skew_join(members, mixed_buckets, ["bucket"], "left_semi").drop("bucket")


def _build_prefix_index(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Index the shingles that could be the rarest one a document shares with a match in another component.

    If `shingle` is the rarest shared one, the overlap is limited to it and the document's later shingles in
    frequency order. This gives `reach`, an upper bound on the other set's `size`. A mostly unique text has no entries.
    """
    numerator, denominator = config.ratio
    shingle_sets = texts.select(
        "doc_id", "component", shingles("text", config.shingle_words).alias("set")
    )
    shingle_sets = materialize_as_table(shingle_sets.withColumn("size", F.size("set")))
    postings = shingle_sets.select(
        "doc_id", "component", "size", F.explode("set").alias("shingle")
    )
    spans_components = (F.min("component") < F.max("component")).alias("spread")
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"), spans_components)
        .filter("spread")
    )
    max_overlap = (
        F.row_number()
        .over(Window.partitionBy("doc_id").orderBy(F.desc("holders"), "shingle"))
        .cast("long")
    )
    max_partner_size = F.floor(
        max_overlap * (numerator + denominator) / numerator
    ) - F.col("size")
    ranked = skew_join(postings, shared_shingles, ["shingle"]).select(
        *postings.columns, max_partner_size.alias("reach")
    )
    return ranked.filter(
        F.col("reach") * denominator >= F.col("size").cast("long") * numerator
    )


def _find_cross_component_candidates(
    texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return candidate (`doc_id`, `partner`) pairs covering all similar texts in different components.

    The partner has the smaller set. Documents are first joined to groups of partners, one per shingle,
    component and size, so same-component or size-incompatible groups are pruned before expanding into pairs.
    """
    prefixes = materialize_as_table(_build_prefix_index(texts, config))
    partners = prefixes.filter(F.col("size") <= F.col("reach")).select(
        "shingle", "component", "size", "doc_id", "reach"
    )
    group_keys = ["shingle", "partner_component", "partner_size"]
    partners = partners.toDF(*group_keys, "partner", "partner_reach")
    partner_groups = partners.groupBy(*group_keys).agg(
        F.max("partner_reach").alias("best_reach")
    )
    matched_groups = skew_join(prefixes, partner_groups, ["shingle"]).filter(
        (F.col("component") != F.col("partner_component"))
        & (F.col("partner_size") <= F.least("size", "reach"))
        & (F.col("size") <= F.col("best_reach"))
    )
    pairs = skew_join(matched_groups, partners, group_keys).filter(
        F.col("size") <= F.col("partner_reach")
    )
    return pairs.select("doc_id", "partner").distinct()
