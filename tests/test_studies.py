"""Studies on small grids, and the models that they fit inside tasks."""

import numpy as np
import pytest
from clicksight.plans import studies
from clicksight.plans.inputs import features_of
from clicksight.plans.recipes import ALT, BASE, Recipe

SMALL = [
    Recipe("forest", "calibrated_forest", {"cv": 3, "max_depth": 4, "balanced": True}, BASE),
    Recipe("boosting", "categorical_boosting", {"balanced": True, "rounds": 10}, BASE),
    Recipe("nearest", "knn", {}, ALT),
]
GRIDS = {"forest": {"num_trees": [5, 10]}, "boosting": {"leaf_l2": [1, 3]}, "nearest": {"k": [5, 9], "metric": ["manhattan"], "weights": ["distance"]}}


@pytest.fixture(scope="module")
def features(spark, sf001):
    return features_of(spark, sf001, (13, 27)).cache()


def test_recipes_compared_over_folds(features):
    recipes = [Recipe("all", "logistic", {"balanced": True}, encoding="target"), Recipe("bayes", "gaussian_nb")]
    found = studies.compare_recipes(features, recipes, k=3).toPandas()
    assert len(found) == 4
    assert found["auc_mean"].between(0.5, 1).all()
