import zlib

import numpy as np
import pytest

from termcast.llm import jobs
from termcast.llm.quality import (
    QualityModel,
    dual_coordinate_descent,
    fit_quality_model,
)
from termcast.sources.scratch import create_small_df
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_rows,
    write_corpus,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_recall_meets_per_class_minimum(spark, medium_data):
    labels = dict(read_rows(medium_data, "labels", ["doc_id", "quality"]))
    predictions = jobs.quality_scores(spark, medium_data).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in predictions
    )
    for label, min_recall in ((1, 0.98), (0, 0.85)):
        is_correct = [
            row.predicted == label
            for row in predictions
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= min_recall


def test_scores_depend_only_on_text_and_training_labels(spark, odd_corpus, tmp_path):
    labels = read_rows(odd_corpus, "labels", ["doc_id", "quality"])
    flipped_labels = [
        (doc_id, label ^ (zlib.crc32(str(doc_id).encode()) % 5 == 0))
        for doc_id, label in labels
    ]
    altered_corpus = write_corpus(
        tmp_path,
        [(*row[:2], "xx", "yy") for row in reversed(read_rows(odd_corpus))],
        flipped_labels,
    )
    assert collect_rows(jobs.quality_scores(spark, altered_corpus)) == collect_rows(
        jobs.quality_scores(spark, odd_corpus)
    )


def test_save_and_load_preserves_scores(spark, odd_corpus, tmp_path):
    docs_df = jobs.read_table(spark, odd_corpus)
    path = str(tmp_path / "model")
    model = jobs.train_quality_classifier(docs_df, odd_corpus)
    model.save(spark, path)
    loaded_model = QualityModel.load(spark, path)
    assert collect_rows(
        loaded_model.with_score(docs_df), "doc_id", "score"
    ) == collect_rows(model.with_score(docs_df), "doc_id", "score")
    with pytest.raises(ValueError, match="does not hold a quality model"):
        QualityModel.load(spark, f"{odd_corpus}/labels.parquet")


def test_dual_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(2)
    features = rng.random((60, 8)) < 0.5
    ratios = rng.normal(size=8)
    labels = rng.random(60) < 0.5
    features[:, 0], features[:, 1] = labels ^ (rng.random(60) < 0.2), True
    weights, bias = dual_coordinate_descent(
        [np.flatnonzero(row) for row in features], labels, ratios, cost=2.0
    )
    scaled = features * ratios
    design_matrix = np.column_stack(
        [scaled / np.linalg.norm(scaled, axis=1, keepdims=True), np.ones(60)]
    )
    signed_matrix = design_matrix * np.where(labels, 1, -1)[:, None]

    def objective(solution):
        return (
            solution @ solution / 2
            + 2.0 * np.maximum(1 - signed_matrix @ solution, 0).sum()
        )

    subgradient_solution = np.zeros(9)
    for step in range(1, 20_000):
        subgradient_solution -= (
            subgradient_solution
            - 2.0 * signed_matrix[signed_matrix @ subgradient_solution < 1].sum(axis=0)
        ) / step
    assert objective(np.append(weights, bias)) == pytest.approx(
        objective(subgradient_solution), rel=0.01
    )


def test_separates_classes_with_capped_sample_and_noisy_labels(spark):
    rows = [
        (doc_id, generate_text(doc_id, 80).replace(" ", " " if doc_id % 3 else " ### "))
        for doc_id in range(150)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(100)]
    labels += [(1, 1), (2, 0), (None, 1), (120, None), (121, 7)]
    docs_df = make_documents_df(spark, [*rows, *EDGE_CASE_ROWS])
    model = fit_quality_model(
        docs_df, create_small_df(spark, labels, LABELS_SCHEMA), max_examples=40
    )
    assert all(
        0 <= score <= 1 for (score,) in collect_rows(model.with_score(docs_df), "score")
    )
    retained_rows = collect_rows(
        model.keep_good(make_documents_df(spark, rows), 0.3), "doc_id", "score"
    )
    assert retained_rows == [(doc_id, "mine") for doc_id in range(150) if doc_id % 3]


@pytest.mark.parametrize("labels, expected", [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_are_constant_when_a_class_is_missing(spark, labels, expected):
    docs_df = make_documents_df(spark, [(1, "a"), (2, None), (3, "b c")])
    scored_df = fit_quality_model(
        docs_df, create_small_df(spark, labels, LABELS_SCHEMA)
    ).with_score(docs_df)
    assert [score for (score,) in collect_rows(scored_df, "score")] == pytest.approx(
        [expected] * 3
    )
