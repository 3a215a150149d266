import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from gridpanel.llm.classifier_chain import (
    SparseRows,
    fit_chain,
    fit_logistic,
    predict_chain,
    sigmoid,
)
from gridpanel.llm.corpus import read_corpus
from gridpanel.llm.queries import document_toxicity
from gridpanel.llm.toxicity import (
    drop_toxic,
    label_categories,
    sample_labelled,
    score_toxicity,
    train_toxicity,
)
from gridpanel.session import create_local_dataframe
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from tests.support import collect_sorted_rows


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    return SparseRows(matrix.shape, *matrix.nonzero(), matrix[matrix.nonzero()])


def test_fit_logistic_matches_dense_newton_solver():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 6)) * (rng.random((300, 6)) < 0.5)
    labels = rng.random(300) < sigmoid(features @ np.arange(-2, 4))
    expected = np.zeros(6)
    for _ in range(30):
        probs = sigmoid(features @ expected)
        hessian = features.T * probs * (1 - probs) @ features + np.eye(6)
        expected -= np.linalg.solve(hessian, features.T @ (probs - labels) + expected)
    actual = fit_logistic(to_sparse_rows(features), labels, np.ones(300), np.ones(6))
    np.testing.assert_allclose(actual, expected, atol=1e-3)


def test_classifier_chain_learns_xor():
    features = np.random.default_rng(1).integers(0, 2, (400, 2)).astype(float)
    labels = np.column_stack(
        [features.sum(axis=1) == 2, features.sum(axis=1) == 1]
    ).astype(float)
    chain_weights = fit_chain(
        to_sparse_rows(features), labels, np.arange(400) % 3, penalty=0.01
    )
    assert (
        predict_chain(to_sparse_rows(features), chain_weights).round() == labels
    ).all()


def test_classifier_chain_ignores_overfit_upstream_predictions():
    noise_labels = (np.arange(300) // 3 % 2).astype(float)
    one_hot_features = to_sparse_rows(np.eye(300))
    chain_weights = fit_chain(
        one_hot_features,
        np.column_stack([noise_labels, noise_labels]),
        np.arange(300) % 3,
        0.01,
    )
    assert (
        predict_chain(one_hot_features, chain_weights)[:, 0].round() == noise_labels
    ).all()
    assert abs(chain_weights[1][-1]) < 0.1


def test_sample_is_capped_per_class_and_ignores_invalid_labels(spark):
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, *((n, "text") for n in range(100, 130))]
    )
    label_rows = [
        (9, 0),
        (9, 1),
        (4, None),
        (None, 1),
        *((n, 0) for n in range(100, 130)),
    ]
    labels_df = create_local_dataframe(spark, label_rows, "doc_id bigint, toxic int")
    sample_df = sample_labelled(docs_df, labels_df, per_class=5)
    assert [
        toxic for toxic, _ in collect_sorted_rows(sample_df, "toxic", "doc_id")
    ] == [False] * 5 + [True]


def test_model_distinguishes_categories_and_keeps_edge_case_rows(spark):
    # Build synthetic toxic examples by appending one abusive phrase to generated text.
    phrases = ["you idiot", "such filth", "I will kill", "grobnak", "", "", "", ""]
    rows = [(n, f"{generate_text(n, 50)} {phrases[n % 8]}") for n in range(200)]
    train_df = documents(spark, rows).withColumn("toxic", col("doc_id") % 8 < 4)
    model = train_toxicity(label_categories(train_df))

    held_out_rows = [
        (1000 + n, f"{phrases[n].upper()}, {generate_text(500 + n, 50)}")
        for n in range(4)
    ]
    docs_df = documents(spark, [*EDGE_CASE_ROWS, *held_out_rows])
    scores_df = score_toxicity(docs_df, model).where("doc_id BETWEEN 1000 AND 1003")
    category_probs = np.array(
        collect_sorted_rows(
            scores_df, "doc_id", "p_insult", "p_contempt", "p_threat", "p_other"
        )
    )
    assert (category_probs[:, 1:].round() == np.eye(4)).all()
    assert drop_toxic(docs_df, model).columns == docs_df.columns
    assert collect_sorted_rows(
        drop_toxic(docs_df, model), "doc_id", "text"
    ) == sort_rows(EDGE_CASE_ROWS)
    assert score_toxicity(docs_df.limit(0), model).count() == 0


def test_empty_training_set_flags_no_documents(spark):
    model = train_toxicity(
        create_local_dataframe(spark, [], "text string, rude int, toxic int")
    )
    scores_df = score_toxicity(documents(spark, EDGE_CASE_ROWS), model)
    assert set(collect_sorted_rows(scores_df, "flagged", "p_rude", "p_toxic")) == {
        (False, 0.5, 0.5)
    }


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, large_source):
    docs_df, labels_df = (
        read_corpus(spark, large_source, name) for name in ("documents", "labels")
    )
    model = train_toxicity(
        label_categories(sample_labelled(docs_df, labels_df.where("doc_id % 4 > 0")))
    )
    held_out_df = score_toxicity(docs_df.where("doc_id % 4 = 0"), model).join(
        labels_df, "doc_id"
    )
    # Exclude garbled toxic documents: they keep their label even when no abusive words remain.
    eval_df = held_out_df.where("toxic = 0 OR quality = 1")
    flag_rates = dict(
        eval_df.groupBy("toxic").agg(avg(col("flagged").cast("int"))).collect()
    )
    assert flag_rates[1] > 0.98 and flag_rates[0] < 0.005


def test_report_matches_labels(spark, sample_source):
    labels_df = read_corpus(spark, sample_source, "labels")
    report_df = document_toxicity(spark, sample_source).join(
        labels_df, "doc_id", "left"
    )
    predictions = collect_sorted_rows(report_df, "toxic", "flagged")
    assert len(predictions) == read_corpus(spark, sample_source, "documents").count()
    is_correct = [
        flagged == toxic for toxic, flagged in predictions if toxic is not None
    ]
    assert np.mean(is_correct) == pytest.approx(1, abs=0.03)
