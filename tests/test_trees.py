"""Tests for tree ensemble scoring and explanations, with brute-force reference implementations."""

import itertools
import math
import random

import numpy as np
import pytest

from termcast.models.ensemble import TreeEnsemble, build_ensemble
from termcast.models.scoring import load_ensemble, with_attributions
from termcast.models.surrogate import with_surrogate
from termcast.sources.schemas import MODEL_NODES
from termcast.sources.scratch import create_small_df
from tests import samples

FEATURE_NAMES = ("a", "b", "c", "d", "e", "unused")


def make_random_nodes(seed: int, num_trees: int, max_depth: int) -> list[dict]:
    """Generate nodes for unbalanced trees, which may be single leaves and often split on the same feature twice."""
    rng = random.Random(seed)
    ids = itertools.count(2**60)
    nodes = []

    def build_subtree(tree_no, weight, depth, cover):
        node_id = next(ids)
        if depth == max_depth or cover == 1 or rng.random() < 0.15:
            split = (None, None, None, None, rng.uniform(-1, 1))
        else:
            left_cover = rng.randint(1, cover - 1)
            children = [
                build_subtree(tree_no, weight, depth + 1, size)
                for size in (left_cover, cover - left_cover)
            ]
            split = (
                rng.choice(FEATURE_NAMES[:-1]).upper(),
                float(rng.randint(0, 3)),
                *children,
                None,
            )
        nodes.append(
            dict(
                zip(
                    MODEL_NODES.types,
                    (node_id, "m", tree_no, weight, depth, *split, cover, 1.0),
                )
            )
        )
        return node_id

    for tree_no in range(num_trees):
        build_subtree(3 * tree_no, rng.uniform(0.1, 2), 0, 10_000)
    return nodes


def make_ensemble(nodes: list[dict]) -> TreeEnsemble:
    return build_ensemble(
        samples.make_arrow_table(MODEL_NODES, [tuple(node.values()) for node in nodes]),
        FEATURE_NAMES,
    )


def coalition_value(nodes: list[dict], row: dict, coalition: set) -> float:
    nodes_by_id = {node["node_id"]: node for node in nodes}

    def evaluate(node):
        if node["feature"] is None:
            return node["leaf_value"]
        left = nodes_by_id[node["left_id"]]
        right = nodes_by_id[node["right_id"]]
        feature = node["feature"].lower()
        if feature in coalition:
            return evaluate(left if row[feature] <= node["threshold"] else right)
        return (
            left["cover"] * evaluate(left) + right["cover"] * evaluate(right)
        ) / node["cover"]

    return sum(
        node["tree_weight"] * evaluate(node)
        for node in nodes
        if node["node_depth"] == 0
    )


def brute_force_shapley(nodes: list[dict], row: dict) -> list[float]:
    n = len(FEATURE_NAMES)
    coalitions = [
        frozenset(names)
        for size in range(n + 1)
        for names in itertools.combinations(FEATURE_NAMES, size)
    ]
    values = {
        coalition: coalition_value(nodes, row, coalition) for coalition in coalitions
    }
    return [
        sum(
            (values[coalition | {feature}] - values[coalition])
            / (n * math.comb(n - 1, len(coalition)))
            for coalition in coalitions
            if feature not in coalition
        )
        for feature in FEATURE_NAMES
    ]


@pytest.mark.parametrize(
    ("column", "lost", "raw_rate"),
    [
        ("threshold", 16.0, 0.6),
        ("right_id", 4, 0.8),
        ("left_id", 3, 0.2),
        ("leaf_value", 0.6, 0.2),
    ],
)
def test_model_with_incomplete_nodes_scores_with_warning(
    spark, caplog, column, lost, raw_rate
):
    nodes_df = samples.make_df(spark, MODEL_NODES, samples.TWO_TREE_NODES).replace(
        lost, None, column
    )
    df = create_small_df(spark, [(0.5, 3.0)], "hist_pass_rate double, lag1_gpa double")
    explanation = with_attributions(df, load_ensemble(nodes_df)).first()
    assert explanation.raw_rate == pytest.approx(raw_rate)
    assert explanation.expected_value + sum(explanation.attributions) == pytest.approx(
        raw_rate
    )
    assert "1 nodes of the model are incomplete" in caplog.text


def test_load_ensemble_rejects_oversized_models_and_unknown_features(spark):
    nodes_df = samples.make_df(spark, MODEL_NODES, samples.TWO_TREE_NODES)
    with pytest.raises(ValueError, match="1 to 5 nodes"):
        load_ensemble(nodes_df, max_nodes=5)
    with pytest.raises(ValueError, match="unknown features: SHOE_SIZE"):
        load_ensemble(nodes_df.replace("LAG1_GPA", "SHOE_SIZE"))


def test_surrogate_recovers_additive_model(spark):
    stumps = [row for row in samples.TWO_TREE_NODES if row[2] == 1]
    stumps += [
        (row[0], "live", 2, 2.0, row[4], row[5] and "LOAD_RATIO", *row[6:])
        for row in stumps
    ]
    model = load_ensemble(
        samples.make_df(spark, MODEL_NODES, stumps),
        ("lag1_gpa", "load_ratio", "unused"),
    )
    df = create_small_df(
        spark,
        [(3.0, 1.0, 5.0), (1.0, 3.0, 5.0)],
        "lag1_gpa double, load_ratio double, unused double",
    )
    atypical_row, typical_row = with_surrogate(
        df, model, typical=[1.0, 3.0, 0.0]
    ).collect()
    assert atypical_row.weights == pytest.approx([0.3, -1.2, 0])
    assert (
        atypical_row.intercept,
        atypical_row.raw_rate,
        atypical_row.fidelity,
    ) == pytest.approx((0.7, -0.2, 1))
    assert (typical_row.weights, typical_row.fidelity) == ([0, 0, 0], 1)
