"""Tests that fitted trees are stored and passed to scoring without unnecessary copies."""

from dataclasses import replace

import numpy as np
import pytest

from tests import market
from tests.compare import assert_tables_equal
from wickline.kernels.trees import pack_trees
from wickline.operators import experiments
from wickline.operators.labels import build_labeled_rows
from wickline.session import materialize
from wickline.settings import ENSEMBLE_CONFIGS

SMALL_RECIPES = {
    model: replace(config, size=4) for model, config in ENSEMBLE_CONFIGS.items()
}


@pytest.fixture(scope="module")
def labeled(spark):
    return materialize(
        build_labeled_rows(
            market.table(
                spark, "candles", market.make_candles(market.generate_closes(200))
            )
        )
    )


def test_walk_forward_serializes_trees_as_binary_without_changing_predictions(
    labeled, monkeypatch
):
    node_dtypes = []
    original_score = experiments.score_candles
    original_fit = experiments.fit_bundles

    def spy_score_candles(df, bundles, features):
        node_dtypes.append(dict(bundles.trees.dtypes)["nodes"])
        return original_score(df, bundles, features)

    monkeypatch.setattr(experiments, "score_candles", spy_score_candles)
    packed_result = experiments.run_walk_forward(labeled, recipe=SMALL_RECIPES["rf"])
    assert node_dtypes == ["binary"]
    monkeypatch.setattr(
        experiments, "fit_bundles", lambda *args, packed: original_fit(*args)
    )
    assert_tables_equal(
        packed_result, experiments.run_walk_forward(labeled, recipe=SMALL_RECIPES["rf"])
    )
