from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gridpanel.llm.bag_minhash import (
    Bags,
    compute_signatures,
    weighted_jaccard_similarities,
)
from gridpanel.llm.corpus import read_corpus
from gridpanel.llm.dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from gridpanel.llm.groups import connected_components
from gridpanel.llm.queries import duplicate_classes
from gridpanel.session import create_local_dataframe
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from tests.support import collect_sorted_rows


def count_shingles(text: str | None) -> Counter:
    words = (text or "").lower().encode().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def weighted_jaccard(a: Counter, b: Counter) -> float:
    intersection = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
    return intersection / (a.total() + b.total() - intersection)


def expected_duplicate_clusters(rows: list[tuple]) -> list[tuple]:
    bags, labels = {doc_id: count_shingles(text) for doc_id, text in rows}, {
        row[0]: row[0] for row in rows
    }
    for a, b in combinations(bags, 2):
        if labels[a] != labels[b] and weighted_jaccard(bags[a], bags[b]) >= 0.8:
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    cluster_sizes = Counter(labels.values())
    return sorted(
        (doc_id, label, cluster_sizes[label], doc_id == label)
        for doc_id, label in labels.items()
    )


def replace_words(text: str, positions: list[int], suffix: object) -> str:
    return " ".join(
        f"w{suffix}" if i in positions else word for i, word in enumerate(text.split())
    )


def make_weighted_bags(*counts: list[int]) -> Bags:
    matrix = np.array(counts)
    bag_ids, shingle_ids = matrix.nonzero()
    return Bags(
        bag_ids,
        shingle_ids.astype(np.uint64),
        matrix[bag_ids, shingle_ids],
        matrix.sum(axis=1),
    )


@pytest.mark.parametrize(
    "a, b",
    [
        ([1, 1, 1, 0], [1, 1, 0, 1]),
        ([3], [4]),
        ([5, 7, 0], [6, 2, 1]),
        ([1_000_000, 1], [700_001, 1]),
        ([1] * 300 + [90], [1] * 300 + [11]),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(a, b):
    signature_a, signature_b = compute_signatures(make_weighted_bags(a, b), 8192)
    expected = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert (signature_a == signature_b).mean() == pytest.approx(expected, abs=0.02)


def test_signatures_are_batch_independent_and_union_is_elementwise_min():
    a, b = [3, 0, 9, 1, 200], [1, 4, 13, 0, 77]
    signatures = compute_signatures(make_weighted_bags(a, b, np.maximum(a, b)), 64)
    assert (signatures[0] == compute_signatures(make_weighted_bags(a), 64)[0]).all()
    assert (signatures[2] == signatures[:2].min(axis=0)).all()


def test_pairwise_similarities_are_exact():
    base_text = generate_text(1, 2500)
    texts = [
        replace_words(base_text, list(range(n, 2500, 40 + n)), n % 3) for n in range(14)
    ]
    texts += ["a b c d e " * 9, "A b c d e " * 6, "a b", "", generate_text(2, 50)]
    bags = Bags.of_texts(pa.array(texts), 5)
    expected = [
        [weighted_jaccard(count_shingles(a), count_shingles(b)) for b in texts]
        for a in texts
    ]
    assert (
        weighted_jaccard_similarities(bags.elements(), bags.sizes).tolist() == expected
    )


def test_connected_components_on_path_and_star_graphs(spark):
    edges = [
        *((n, n + 1) for n in range(60)),
        *((999, n) for n in range(100, 200)),
        (500, 500),
    ]
    members = defaultdict(list)
    edges = create_local_dataframe(spark, edges, "a long, b long")
    for node, component in collect_sorted_rows(connected_components(edges)):
        members[component].append(node)
    assert sorted(members.values()) == [list(range(61)), [*range(100, 200), 999]]


def test_transitive_and_dense_clusters_match_brute_force_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr("gridpanel.llm.groups.BROADCAST_ROWS", 0)
    base = generate_text(1, 150, 10**6)
    passage = generate_text(2, 100, 10**6)
    words = generate_text(3, 54, 10**6).split()
    variants = [
        replace_words(base, list(range(5, 5 + 12 * step, 6)), "step")
        for step in range(5)
    ]
    texts = [replace_words(variants[n % 5], [70 + n], n) for n in range(75)]
    texts += variants[:3]
    texts += [
        f"{passage} {generate_text(100 + n % 60, 30, 10**6)} {n}" for n in range(70)
    ]
    texts += [" ".join(words[:n]) for n in (54, 44, 35)] + [
        "la " * 104,
        "la " * 84,
        "la " * 60,
    ]
    rows = list(enumerate([*texts, *[passage] * 50]))
    clusters_df = near_duplicate_classes(
        documents(spark, rows), SimilarityConfig(block_shingles=1500)
    )
    assert collect_sorted_rows(clusters_df) == expected_duplicate_clusters(rows)


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (None, generate_text(11, 70)),
        (None, "ONE"),
        (30, replace_words(generate_text(8, 30_000), [9], 0)),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == sort_rows(
        {r for r in EDGE_CASE_ROWS if r[0] not in (2, 3)}
    )


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_classes(documents(spark, [])).count() == 0


def test_report_matches_brute_force_clustering(spark, tiny_source):
    rows = collect_sorted_rows(
        read_corpus(spark, tiny_source, "documents"), "doc_id", "text"
    )
    expected = expected_duplicate_clusters(rows)
    assert not all(is_canonical for *_, is_canonical in expected)
    assert collect_sorted_rows(duplicate_classes(spark, tiny_source)) == expected
