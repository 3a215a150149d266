"""Find near-duplicate classes: connected components of documents with similar bags of shingles.

1. Compute each document's MinHash signature once, and deduplicate identical bags.
2. Bags that match on a signature band share an LSH bucket, whose first member is the pivot.
3. Compare each member with its pivots by exact multiset Jaccard similarity. This fully resolves a
   group of duplicates of any size.
4. A member that does not match its pivot may still match another member. Compare unmatched members
   with all the pivot's members, in bounded-size tiles that emit a spanning forest, not all pairs.

Any two bags in a bucket thus end up connected or known to be dissimilar, with no bucket size cap.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_remove,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    every,
    explode,
    first,
    greatest,
    isnull,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
)

from gridpanel.llm.arrays import (
    to_list_array,
    from_list_array,
    lengths_to_offsets,
    pack,
)
from gridpanel.llm.bag_minhash import (
    Bags,
    compute_band_keys,
    compute_signatures,
    weighted_jaccard_similarities,
)
from gridpanel.llm.corpus import select_texts, sanitize_text
from gridpanel.llm.groups import (
    broadcast_if_small,
    connected_components,
    aggregate_groups,
    lookup_join,
    salted_join,
)
from gridpanel.llm.tasks import map_slices
from gridpanel.storage.workspace import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, LSH and blocking settings for near-duplicate detection.

    With the default bands, LSH misses 1 in 20,000 pairs that are exactly at the threshold. Each
    tile block holds about ``block_shingles`` shingles and at most about ``block_bags`` bags.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_slots: int = 5
    block_shingles: int = 1 << 18
    block_bags: int = 768


def _row_key() -> Column:
    """Return a 16-byte hash key that identifies rows with the same id and text."""
    doc_id = coalesce(col("doc_id").cast("long").cast("string"), lit(""))
    return unhex(md5(concat_ws(":", doc_id, sanitize_text())))


def _compute_lsh_buckets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign row ids and LSH ``buckets``; ``bag`` is the lowest row id with identical shingles."""

    def hash_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        bags = Bags.of_texts(batch["text"], config.shingle_words)
        band_keys = compute_band_keys(
            compute_signatures(bags, config.bands * config.band_slots), config.bands
        )
        row_offsets = np.arange(len(batch) + 1)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "key": batch["key"],
                "digest": pack(bags.digests().ravel(), 2 * row_offsets),
                "buckets": to_list_array(band_keys.ravel(), config.bands * row_offsets),
            }
        )

    schema = "doc_id bigint, key binary, digest binary, buckets array<bigint>"
    hashed = map_slices(texts, hash_batch, schema).withColumn(
        "row", monotonically_increasing_id()
    )
    hashed = materialize(hashed)
    duplicates = aggregate_groups(
        hashed, "digest", "copies > 1", bag=F.min("row"), copies=count("*")
    )
    joined = lookup_join(hashed, duplicates, "digest", "row", "left")
    return materialize(
        joined.selectExpr("doc_id", "key", "buckets", "row", "nvl(bag, row) AS bag")
    )


def _find_candidates(distinct_bags: DataFrame) -> DataFrame:
    """Return candidate pairs of each bag and the ``pivot`` of every bucket it shares."""
    members = distinct_bags.select("bag", explode("buckets").alias("bucket"))
    shared_buckets = aggregate_groups(
        members, "bucket", "bags > 1", pivot=F.min("bag"), bags=count("*")
    )
    pairs = lookup_join(members, shared_buckets.drop("bags"), "bucket", "bag")
    return materialize(pairs.where("bag != pivot").select("pivot", "bag").distinct())


def _compute_bag_elements(
    texts: DataFrame, bag_keys: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Recompute ``elements`` from the text of each bag in ``bag_keys`` (``key``, ``bag``)."""

    def shingle_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        bags = Bags.of_texts(batch["text"], config.shingle_words)
        elements = to_list_array(
            bags.elements().view(np.int64), lengths_to_offsets(bags.sizes)
        )
        return pa.record_batch({"bag": batch["bag"], "elements": elements})

    bag_texts = texts.join(broadcast_if_small(materialize(bag_keys)), "key").select(
        "bag", "text"
    )
    return materialize(
        map_slices(
            bag_texts.distinct(), shingle_batch, "bag bigint, elements array<bigint>"
        )
    )


def _compare_with_pivots(
    candidates: DataFrame, bags: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each candidate with its ``size`` and whether it matches its pivot (``alike``)."""
    pivots = bags.toDF("pivot", "theirs")
    pairs = salted_join(
        bags.join(broadcast_if_small(candidates), "bag"), pivots, "pivot", "bag"
    )
    size = F.size("elements")
    overlap = F.size(array_intersect("elements", "theirs"))
    is_match = overlap / (size + F.size("theirs") - overlap) >= config.threshold
    return materialize(
        pairs.select("pivot", "bag", size.alias("size"), is_match.alias("alike"))
    )


def _find_unresolved_members(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return all members of pivots with unmatched members, plus unmatched/matched block counts."""
    weight = greatest("size", lit(config.block_shingles // config.block_bags)).cast(
        "long"
    )

    def count_blocks(condition: Column) -> Column:
        return greatest(
            ceil(F.sum(when(condition, weight)) / config.block_shingles), lit(1)
        )

    pivots = aggregate_groups(
        members,
        "pivot",
        "has_strays",
        has_strays=~every("alike") & (count("*") > 1),
        stray_blocks=count_blocks(~col("alike")),
        alike_blocks=count_blocks(col("alike")),
    )
    members = members.select("pivot", "bag", "size", "alike")
    return materialize(lookup_join(members, pivots, "pivot", "bag"))


def _prune_isolated_members(
    members: DataFrame, bags: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Prune oversized pivot groups caused by shared boilerplate, without losing any matches.

    A bag can match another in these groups only if enough of its shingles occur in them repeatedly.
    """
    is_oversized = col("stray_blocks") > 1
    oversized_groups = members.where(is_oversized)
    if oversized_groups.isEmpty():
        return members
    unshared_counts = (
        bags.join(broadcast_if_small(oversized_groups), "bag", "semi")
        .select("bag", explode("elements").alias("element"))
        .groupBy("element")
        .agg(F.min("bag").alias("bag"), count("*").alias("holders"))
        .where("holders = 1")
        .groupBy("bag")
        .agg(count("*").alias("unshared"))
    )
    max_similarity = (col("size") - coalesce("unshared", lit(0))) / col("size")
    may_match = ~is_oversized | (max_similarity >= config.threshold)
    candidates = members.join(unshared_counts, "bag", "left").where(may_match)
    return _find_unresolved_members(materialize(candidates), config)


def _link_unmatched_members(
    members: DataFrame, bags: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect the similar bags within each tile.

    A pivot's unmatched members are hash-partitioned into its first blocks and its matched members
    into the rest. A tile is a pair of blocks, at least one of which holds unmatched members.
    """

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("bag")
        elements, offsets = from_list_array(tile["elements"].combine_chunks())
        adjacency = (
            weighted_jaccard_similarities(elements, np.diff(offsets))
            >= config.threshold
        )
        bag_ids = tile["bag"].to_numpy()
        roots = np.full(len(tile), -1)
        for root in np.flatnonzero(adjacency.sum(axis=1) > 1):
            frontier = [root] if roots[root] < 0 else []
            while len(frontier):
                roots[frontier] = root
                frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
        return pa.table({"a": bag_ids[roots[roots >= 0]], "b": bag_ids[roots >= 0]})

    is_match = col("alike")
    unmatched_blocks = col("stray_blocks")
    matched_blocks = col("alike_blocks")
    pair_hash = xxhash64("bag", "pivot")
    block = when(
        is_match, unmatched_blocks + pmod(pair_hash, matched_blocks)
    ).otherwise(pmod(pair_hash, unmatched_blocks))
    other_blocks = sequence(
        lit(0),
        when(is_match, unmatched_blocks).otherwise(unmatched_blocks + matched_blocks)
        - 1,
    )
    return (
        bags.join(broadcast_if_small(members), "bag")
        .withColumn("block", block)
        .withColumn("other", explode(array_remove(other_blocks, block)))
        .selectExpr(
            "pivot",
            "least(block, other) i",
            "greatest(block, other) j",
            "bag",
            "elements",
        )
        .groupBy("pivot", "i", "j")
        .applyInArrow(build_spanning_forest, "a bigint, b bigint")
    )


def _assign_duplicate_classes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = select_texts(docs, _row_key().alias("key"))
    bucketed = _compute_lsh_buckets(texts, config)
    distinct_bags = bucketed.where("row = bag")
    candidates = _find_candidates(distinct_bags)
    candidate_ids = (
        candidates.select("bag").union(candidates.select("pivot")).distinct()
    )
    bags = _compute_bag_elements(
        texts, distinct_bags.join(candidate_ids, "bag").select("key", "bag"), config
    )

    members = _compare_with_pivots(candidates, bags, config)
    unresolved = _prune_isolated_members(
        _find_unresolved_members(members, config), bags, config
    )
    edges = _link_unmatched_members(unresolved, bags, config).union(
        members.where("alike").select("pivot", "bag")
    )
    components = connected_components(edges).toDF("bag", "component")

    clustered = lookup_join(bucketed.drop("buckets"), components, "bag", "row", "left")
    clustered = materialize(
        clustered.withColumn("component", coalesce("component", "bag"))
    )
    canonical_row = F.min(
        struct(isnull("doc_id").alias("unnamed"), "doc_id", "key", "row")
    )
    classes = aggregate_groups(
        clustered, "component", "size > 1", first=canonical_row, size=count("*")
    )
    return lookup_join(clustered, classes, "component", "row", "left").selectExpr(
        "doc_id",
        "nvl(first.doc_id, doc_id) AS class_id",
        "nvl(size, 1) AS class_size",
        "nvl(first.row, row) = row AS kept",
        "key",
    )


def near_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for each input row.

    ``class_id`` is the lowest id in the class, and exactly one row with that id is kept. Null ids
    sort last, and identical rows are treated like any other duplicates. Matching ignores case and
    whitespace type. A text shorter than one shingle matches only texts with the same words, and
    all null, empty and blank texts form a single class.
    """
    return _assign_duplicate_classes(docs, config).drop("key")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the input rows that `near_duplicate_classes` marks as kept, unchanged.

    Ties between rows with the same id and text are broken arbitrarily. Texts are shuffled only if
    there are too many dropped rows to broadcast their keys.
    """
    keep_flags = _assign_duplicate_classes(docs, config).groupBy("key")
    keep_flags = keep_flags.agg(
        F.min("kept").alias("all_stay"), F.max("kept").alias("one_stays")
    )
    affected_keys = materialize(keep_flags.where("NOT all_stay"))
    keyed_docs = docs.select(struct("*").alias("doc"), _row_key().alias("key"))
    unaffected_docs = keyed_docs.join(broadcast_if_small(affected_keys), "key", "anti")
    duplicates = keyed_docs.join(
        broadcast_if_small(affected_keys.where("one_stays")), "key", "semi"
    )
    deduplicated = duplicates.groupBy("key").agg(first("doc").alias("doc"))
    return unaffected_docs.unionByName(deduplicated).select("doc.*")
