import re
import tracemalloc
import zlib
from collections import Counter
from itertools import product
from math import e, log2, log10
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from gridpanel.llm.attention import (
    AttentionConfig,
    AttentionModel,
    _BufferPool,
    _unnormalized_softmax,
)
from gridpanel.llm.corpus import read_corpus
from gridpanel.llm.language_model import (
    _repartition_to_cores,
    score_documents,
    train_attention,
)
from gridpanel.llm.queries import SCORING_RANKS, language_model_scores
from gridpanel.llm.subwords import get_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from tests.support import collect_sorted_rows

SMALL_ARCHITECTURE = AttentionConfig(
    window=5, stride=3, width=4, embeddings=8, branching=3, batch_windows=16
)
BASE_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


@pytest.fixture
def model() -> AttentionModel:
    """Return a model with a 20-token vocabulary and random float64 weights."""
    counts = np.arange(20.0) ** 2
    n_params = len(AttentionModel(counts, SMALL_ARCHITECTURE).parameters)
    return AttentionModel(
        counts, SMALL_ARCHITECTURE, np.random.default_rng(1).normal(0, 0.7, n_params)
    )


@pytest.fixture
def scalar_exponentials(monkeypatch) -> None:
    """Simulate a CPU on which NumPy has no SIMD implementation of exponentials."""
    monkeypatch.setattr(
        "gridpanel.llm.attention._has_vector_code", lambda function: False
    )
    monkeypatch.setattr("gridpanel.llm.attention._logit_scale", lambda: log2(e))


def token_log_probabilities(model: AttentionModel, ids: list[int]) -> np.ndarray:
    windows, _ = model.windows(np.array(ids), np.array([0, len(ids)]))
    return model.log_probabilities(windows).ravel()


def assert_base_scores(scores_df, rows, is_held_out) -> None:
    def tokenize(text):
        return [*re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()), None]

    counts = Counter(
        t for doc_id, text in rows if not is_held_out(doc_id) for t in tokenize(text)
    )
    total = counts.total()
    expected = sort_rows(
        (
            doc_id,
            is_held_out(doc_id),
            len(tokenize(text)),
            sum(token in counts for token in tokenize(text)),
            total,
            sum(
                log10((counts[t] + 1) / (total + len(counts) + 1))
                for t in tokenize(text)
            ),
        )
        for doc_id, text in rows
    )
    actual = collect_sorted_rows(scores_df, *BASE_COLUMNS, "score")
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-11
    )
    assert all(-1e9 < row[6] < 0 for row in actual)


@pytest.mark.parametrize("context", [[], [3, 7], [1, 2, 3, 18, 5, 6, 7]])
def test_next_token_probabilities_sum_to_one(model, context):
    log_probs = [
        token_log_probabilities(model, [*context, next_id])[len(context)]
        for next_id in range(20)
    ]
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_batched_attention_matches_per_position_reference(model):
    ids = np.random.default_rng(4).integers(0, 20, 17)
    windows, _ = model.windows(ids, np.array([0, len(ids)]))
    weights, expected = model.weights, []

    def softmax(logits):
        return np.exp(logits) / np.exp(logits).sum()

    for window, end in product(
        windows,
        range(
            SMALL_ARCHITECTURE.window - SMALL_ARCHITECTURE.stride + 1,
            SMALL_ARCHITECTURE.window + 1,
        ),
    ):
        if (target := window[end]) != model.pad_id:
            context = weights["embedding"][model._embedding_of[window[:end]]]
            attn_weights = softmax(
                context @ (context[-1] @ weights["query"])
                + weights["distance"][:end][::-1]
            )
            hidden_state = np.append(
                attn_weights @ context @ weights["value"] + context[-1], 1
            )
            branch, leaf = divmod(
                int(model._leaves[target]), SMALL_ARCHITECTURE.branching
            )
            branch_probs, leaf_probs = (
                softmax(weights["node"][node] @ hidden_state)
                for node in (0, 1 + branch)
            )
            expected.append(
                np.log(branch_probs[branch] * leaf_probs[leaf])
                + model._log_shares[target]
            )
    assert token_log_probabilities(model, ids)[: len(ids)] == pytest.approx(expected)


@pytest.mark.parametrize("size", [{"width": 7}, {"stride": 129}, {"branching": 1}])
def test_config_rejects_invalid_sizes(size):
    with pytest.raises(ValueError):
        AttentionConfig(**size)


def test_default_model_distinguishes_rare_tokens_at_distance_90():
    model = AttentionModel(1e6 / np.arange(1, 50_001), AttentionConfig())
    assert len(set(model._embedding_of[:-1])) == len(set(model._leaves[:-1])) == 50_000
    log_prob_a, log_prob_b = (
        token_log_probabilities(model, [rare_id, *range(90)])[90]
        for rare_id in (40_000, 42_048)
    )
    assert log_prob_a != log_prob_b


def test_attention_is_causal_and_spans_window_boundaries(model):
    before = token_log_probabilities(model, [1, 2, 3, 4, 5, 6])
    after = token_log_probabilities(model, [1, 18, 3, 4, 5, 6])
    assert before[0] == after[0]
    assert (before[1:] != after[1:]).all()


def test_windows_score_each_token_once_and_respect_document_boundaries(model):
    ids = np.random.default_rng(2).integers(0, 20, 100)
    offsets = np.array([0, 1, 7, 100])
    targets = model.windows(ids, offsets)[0][:, -SMALL_ARCHITECTURE.stride :].ravel()
    assert targets[targets != model.pad_id].tolist() == ids.tolist()
    per_doc_scores = [
        token_log_probabilities(model, ids[a:b]).sum() / np.log(10)
        for a, b in zip(offsets, offsets[1:])
    ]
    assert model.score(ids, offsets) == pytest.approx(per_doc_scores)


def test_gradient_matches_finite_differences(model):
    windows, _ = model.windows(
        np.random.default_rng(3).integers(0, 20, 40), np.array([0, 11, 40])
    )
    numerical_gradient = []
    for i, value in enumerate(model.parameters.copy()):
        losses = []
        for perturbed in (value + 1e-6, value - 1e-6, value):
            model.parameters[i] = perturbed
            losses.append(-model.log_probabilities(windows).sum())
        numerical_gradient.append((losses[0] - losses[1]) / 2e-6)
    np.testing.assert_allclose(model.gradient(windows), numerical_gradient, atol=1e-5)


def test_block_size_does_not_affect_probabilities_or_gradient(model, monkeypatch):
    windows, _ = model.windows(
        np.random.default_rng(5).integers(0, 20, 20), np.array([0, 7, 20])
    )
    log_probs = model.log_probabilities(windows)
    gradient = model.gradient(windows)
    monkeypatch.setattr("gridpanel.llm.attention._BLOCK_WINDOWS", 3)
    monkeypatch.setattr("gridpanel.llm.attention._BLOCK_TARGETS", 3)
    np.testing.assert_allclose(model.log_probabilities(windows), log_probs, atol=1e-12)
    np.testing.assert_allclose(model.gradient(windows), gradient, atol=1e-12)


def test_sparse_update_matches_dense_adagrad_step(model):
    ids = np.array([19, 17, 3, 17, 3, 19])
    offsets = np.array([0, 6])
    gradient = model.gradient(model.windows(ids, offsets)[0])
    step = 0.3 * gradient / np.sqrt(1 + gradient**2)
    step[SMALL_ARCHITECTURE.embeddings * SMALL_ARCHITECTURE.width :][
        : 2 * SMALL_ARCHITECTURE.width**2
    ] /= (SMALL_ARCHITECTURE.width**0.5)
    expected = model.parameters - step
    model.learn(ids, offsets, rate=0.3)
    np.testing.assert_allclose(model.parameters, expected, atol=1e-12)


def test_scoring_does_not_materialize_full_batch_logits():
    model = AttentionModel(1e6 / np.arange(1, 50_001), AttentionConfig())
    ids = np.random.default_rng(6).integers(0, 50_000, 128 * 96)
    tracemalloc.start()
    try:
        model.score(ids, np.array([0, len(ids)]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 10 << 20


def test_training_reuses_buffers():
    model = AttentionModel(1e6 / np.arange(1, 50_001), AttentionConfig())
    ids = np.random.default_rng(7).integers(0, 2000, 128 * 96)
    model.learn(ids, np.array([0, len(ids)]), rate=0.3)
    tracemalloc.start()
    try:
        model.learn(ids, np.array([0, len(ids)]), rate=0.3)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 6 << 20


def test_state_does_not_leak_between_batches(model):
    ids = np.random.default_rng(8).integers(0, 20, 400)
    small_batch, large_batch = (
        model.windows(ids, np.array([0, count]))[0] for count in (10, 400)
    )
    log_probs = model.log_probabilities(small_batch)
    gradient = model.gradient(small_batch)
    model.gradient(large_batch)
    np.testing.assert_allclose(model.gradient(small_batch), gradient, atol=1e-12)
    np.testing.assert_allclose(
        model.log_probabilities(small_batch), log_probs, atol=1e-12
    )


@pytest.mark.parametrize("spread", [1, 8])
def test_exp2_matches_exp_with_and_without_logit_clipping(model, monkeypatch, spread):
    model.parameters *= spread
    windows, _ = model.windows(
        np.random.default_rng(9).integers(0, 20, 40), np.array([0, 40])
    )
    results = []
    for scale in (1.0, log2(e)):
        monkeypatch.setattr(
            "gridpanel.llm.attention._logit_scale", lambda scale=scale: scale
        )
        results.append(
            np.append(model.log_probabilities(windows), model.gradient(windows))
        )
    np.testing.assert_allclose(*results, atol=1e-7)


def test_unnormalized_softmax_keeps_float32_accuracy_without_numpy_exp(
    scalar_exponentials, monkeypatch
):
    exponents = np.append(np.linspace(-50, 50, 100_001), [-1e30, 1e30]).astype(
        np.float32
    )
    exact = np.exp2(exponents.clip(-30 * log2(e), 30 * log2(e)), dtype=float)
    with monkeypatch.context() as patch:
        patch.delattr(np, "exp")
        patch.delattr(np, "exp2")
        ratios = _unnormalized_softmax(exponents, _BufferPool(exponents.dtype)) / exact
    np.testing.assert_allclose(ratios, ratios.mean(), rtol=1e-6)


def test_float32_model_with_approximate_exp_matches_float64(model, scalar_exponentials):
    float32_model = AttentionModel(
        np.arange(20.0) ** 2, SMALL_ARCHITECTURE, model.parameters.astype(np.float32)
    )
    windows, _ = model.windows(
        np.random.default_rng(10).integers(0, 20, 40), np.array([0, 40])
    )
    for method in (AttentionModel.log_probabilities, AttentionModel.gradient):
        np.testing.assert_allclose(
            method(float32_model, windows), method(model, windows), atol=5e-5
        )


def test_attention_skips_at_least_half_of_masked_pairs():
    model = AttentionModel(np.ones(20), AttentionConfig())
    windows, _ = model.windows(np.arange(96) % 20, np.array([0, 96]))
    ((_, activations),) = model._attend(windows, model._blank_states(windows))
    n_unmasked = sum(range(33, 129))
    assert np.count_nonzero(activations.odds) == n_unmasked
    assert activations.odds.size - n_unmasked <= (96 * 128 - n_unmasked) / 2


@pytest.mark.parametrize("targets", [1, 2])
def test_band_size_does_not_affect_probabilities_or_gradient(
    model, monkeypatch, targets
):
    monkeypatch.setattr("gridpanel.llm.attention._BAND_TARGETS", targets)
    banded_model = AttentionModel(
        np.arange(20.0) ** 2, SMALL_ARCHITECTURE, model.parameters
    )
    windows, _ = model.windows(
        np.random.default_rng(11).integers(0, 20, 40), np.array([0, 7, 40])
    )
    for method in (AttentionModel.log_probabilities, AttentionModel.gradient):
        np.testing.assert_allclose(
            method(banded_model, windows), method(model, windows), atol=1e-12
        )


def test_training_cleans_up_shuffle_and_broadcast_files(spark):
    sc = spark.sparkContext
    local_dirs = sc._jsc.sc().env().blockManager().diskBlockManager().localDirsString()

    def list_temp_files() -> set[Path]:
        shuffle_files = (
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*")
        )
        return {*shuffle_files, *Path(sc._temp_dir).iterdir()}

    # Use the bytes of a SHA-512 digest as 32 synthetic token IDs per row.
    train_df = spark.range(200, numPartitions=sc.defaultParallelism + 1).selectExpr(
        "id AS row", "unhex(sha2(string(id), 512)) AS ids"
    )
    files_before = list_temp_files()
    id_counts, _ = train_attention(
        train_df, 65_535, AttentionConfig(), passes=2, rate=0.3
    )
    assert id_counts.sum() == 200 * 32
    assert list_temp_files() - files_before == set()


def test_repartition_balances_rows_across_cores_with_empty_input_partitions(spark):
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.range(2000 * n_cores, numPartitions=4 * n_cores).toDF("row")
    repartitioned_df = _repartition_to_cores(df.where(col("row") < 1000 * n_cores))
    partition_sizes = [
        count
        for _, count in repartitioned_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1000 * n_cores
    assert len(partition_sizes) == n_cores and max(partition_sizes) < 1200


def test_attention_learns_dependency_beyond_previous_token():
    def generate_sequences(seed):
        # Each sequence repeats four random token IDs with period 4.
        ids = np.tile(np.random.default_rng(seed).integers(0, 6, (3000, 4)), 10)
        return ids.ravel(), np.arange(3001) * 40

    model = AttentionModel(np.ones(7), AttentionConfig(batch_windows=64))
    model.learn(*generate_sequences(0), rate=0.3)
    assert model.score(*generate_sequences(1)).mean() / 40 > 0.3 * log10(1 / 6)


@pytest.mark.parametrize("trained_up_to", [8, -(2**63) - 1])
def test_edge_case_base_scores_are_exact_with_limited_broadcast_vocabulary(
    spark, trained_up_to
):
    is_held_out = col("doc_id") >= trained_up_to + 1
    docs_df = documents(spark, EDGE_CASE_ROWS)
    ranks_path = get_tokenizer_path(SCORING_RANKS)
    scores_df = score_documents(
        docs_df, is_held_out, ranks_path, passes=1, common_words=20
    )
    assert_base_scores(
        scores_df,
        EDGE_CASE_ROWS,
        lambda doc_id: doc_id is None or doc_id > trained_up_to,
    )


def test_empty_input_returns_no_scores(spark):
    ranks_path = get_tokenizer_path(SCORING_RANKS)
    assert (
        score_documents(documents(spark, []), lit(False), ranks_path, passes=1).count()
        == 0
    )


def test_training_improves_held_out_but_not_out_of_distribution_scores(spark):
    rows = [(n, generate_text(n, 1500)) for n in range(60)] + [
        (60, generate_text(60, 1500)[::-1])
    ]

    def train_and_score(n_epochs):
        is_held_out = col("doc_id") >= 59
        ranks_path = get_tokenizer_path(SCORING_RANKS)
        config = AttentionConfig(batch_windows=64)
        scores_df = score_documents(
            documents(spark, rows), is_held_out, ranks_path, config, n_epochs
        )
        return dict(scores_df.selectExpr("doc_id", "score / n_subwords").collect())

    untrained_scores = train_and_score(0)
    trained_scores = train_and_score(3)
    assert trained_scores[59] > 0.8 * untrained_scores[59]
    assert trained_scores[60] < 2 * trained_scores[59]


def test_report_selects_held_out_split_by_doc_id_checksum(spark, tiny_source):
    rows = collect_sorted_rows(
        read_corpus(spark, tiny_source, "documents"), "doc_id", "text"
    )
    report_df = language_model_scores(spark, tiny_source)
    assert_base_scores(
        report_df, rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
