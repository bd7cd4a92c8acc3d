"""Recipes: a feature list, a preprocessing and a model, fitted as one unit.

``fit_recipe(recipe, train)`` fits every statistic and the model on the
training rows only and returns a scorer for any rows. Encoders that need
labels (target encoding, ordered target statistics) are re-applied at
scoring time from the training rows, so scored rows never see their own
labels.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksight.operators import models as M
from clicksight.operators import preprocess as P
from clicksight.operators.features import CATEGORICALS, ENTITY_KEYS, FEATURES, NUMERIC_FEATURES
from clicksight.operators.splits import stratified_folds
from clicksight.session import materialize

KEYS = list(ENTITY_KEYS)


@dataclass
class Recipe:
    """A named pipeline: model ``kind``, its ``params``, features and encoding."""

    name: str
    kind: str
    params: dict = field(default_factory=dict)
    features: tuple = FEATURES
    encoding: str = ""           # default chosen by kind
    description: str = ""

    def with_params(self, **params) -> Recipe:
        return Recipe(self.name, self.kind, {**self.params, **params}, self.features, self.encoding, self.description)

    def params_json(self) -> str:
        return json.dumps(self.params, sort_keys=True)

    @property
    def default_encoding(self) -> str:
        if self.encoding:
            return self.encoding
        if self.kind in ("forest", "calibrated_forest", "gbt"):
            return "ordinal"
        if self.kind == "categorical_boosting":
            return "ordered"
        return "onehot"


LINEAR_KINDS = ("logistic", "bagged_logistic", "gaussian_nb", "knn")


def _split_features(recipe: Recipe) -> tuple[list[str], list[str]]:
    num = [c for c in recipe.features if c in NUMERIC_FEATURES]
    cat = [c for c in recipe.features if c in CATEGORICALS]
    return num, cat


class Fitted:
    """A fitted recipe; ``score(df)`` returns df's keys, label and ``score``."""

    def __init__(self, recipe: Recipe, train: DataFrame):
        self.recipe = recipe
        self.train = train
        self.state: P.PreprocessState | None = None
        self.model = None
        self.extra: dict = {}

    # Design vectors ------------------------------------------------------

    def _label_encoded(self, rows: DataFrame, fit: bool) -> DataFrame:
        """Rows with ``features`` when categories are encoded from labels."""
        num, cat = _split_features(self.recipe)
        enc = self.recipe.default_encoding
        if not cat:
            return self.state.transform(rows)
        if fit:
            both = rows.withColumn("fit_row", F.lit(True))
        else:
            both = self.train.withColumn("fit_row", F.lit(True)).unionByName(
                rows.withColumn("fit_row", F.lit(False)), allowMissingColumns=True
            )
        src = both.select(*KEYS, "fit_row", "label", *cat)
        if enc == "target":
            long = P.target_encode(src, categorical=cat, seed=self.recipe.params.get("seed", 42))
        else:
            long = P.ordered_target_stats(src, categorical=cat, prior=self.recipe.params.get("prior", 0.5), seed=self.recipe.params.get("seed", 42))
        wide = P.wide_encodings(long.where(F.col("fit_row") == F.lit(fit)), categorical=cat)
        numbers = self.state.columns() if self.state is not None else []
        base = rows if self.state is None else rows.withColumn("__num", F.array(*numbers).cast("array<double>"))
        joined = base.join(wide, KEYS, "left")
        enc_cols = [F.coalesce(F.col(f"{c}_enc"), F.lit(0.5)) for c in cat]
        parts = ([F.col("__num")] if self.state is not None else []) + [F.array(*enc_cols).cast("array<double>")]
        out = joined.withColumn("features", F.concat(*parts) if len(parts) > 1 else parts[0])
        return out.drop("__num", *[f"{c}_enc" for c in cat])

    def design(self, rows: DataFrame, fit: bool = False) -> DataFrame:
        if self.recipe.default_encoding in ("target", "ordered"):
            return self._label_encoded(rows, fit)
        return self.state.transform(rows)

    # Scoring --------------------------------------------------------------

    def score(self, rows: DataFrame, out: str = "score") -> DataFrame:
        kind = self.recipe.kind
        keep = [c for c in rows.columns if c not in ("features",)]
        d = self.design(rows)
        if kind == "bagged_logistic":
            s = M.bagged_logistic_score(self.model, d, out)
        elif kind == "knn":
            p = self.recipe.params
            s = M.knn_scores(self.extra["fit"], d, p.get("k", 15), p.get("metric", "euclidean"), p.get("weights", "uniform"), out=out)
        elif kind == "calibrated_forest":
            parts = []
            for i, (model, a, b) in enumerate(self.model):
                parts.append(M.apply_platt(M.probability_of_one(model, d, "__s"), a, b, "__s", f"__c{i}").select(*KEYS, f"__c{i}"))
            s = d
            for p in parts:
                s = s.join(p, KEYS, "left")
            s = s.withColumn(out, sum((F.col(f"__c{i}") for i in range(len(parts))), F.lit(0.0)) / float(len(parts)))
        else:
            s = M.probability_of_one(self.model, d, out)
            if "platt" in self.extra:
                a, b = self.extra["platt"]
                s = M.apply_platt(s, a, b, out, out)
        return s.select(*keep, out)


def _fit_state(recipe: Recipe, train: DataFrame) -> P.PreprocessState | None:
    num, cat = _split_features(recipe)
    enc = recipe.default_encoding
    if enc in ("target", "ordered"):
        if not num:
            return None
        impute = "constant" if enc == "ordered" else "median"
        scale = recipe.kind in LINEAR_KINDS
        return P.fit_preprocessor(train, num, [], impute=impute, scale=scale, encoding="none")
    scale = recipe.kind in LINEAR_KINDS or recipe.params.get("scale", False)
    return P.fit_preprocessor(train, num, cat, impute="median", scale=scale, encoding=enc)


def fit_recipe(recipe: Recipe, train: DataFrame) -> Fitted:
    """Fit preprocessing and model on ``train`` (keys, label, feature columns)."""
    fitted = Fitted(recipe, materialize(train))
    fitted.state = _fit_state(recipe, fitted.train)
    d = fitted.design(fitted.train, fit=True)
    p = recipe.params
    kind = recipe.kind
    seed = p.get("seed", 42)
    if p.get("balanced"):
        d = P.with_balanced_weight(d)
    d = materialize(d)
    weight = "weight" if p.get("balanced") else None
    if kind == "logistic":
        fitted.model = M.logistic(d, p.get("penalty", "l2"), p.get("C", 1.0), p.get("alpha"), weight)
    elif kind == "bagged_logistic":
        fitted.model = M.bagged_logistic_fit(d, p.get("n_models", 10), p.get("C", 1.0), seed)
    elif kind == "gaussian_nb":
        fitted.model = M.gaussian_nb(d)
    elif kind == "knn":
        fitted.extra["fit"] = d
    elif kind == "forest":
        fitted.model = M.random_forest(d, p.get("num_trees", 300), p.get("max_depth", 12), p.get("min_leaf", 2), weight=weight, seed=seed)
    elif kind == "calibrated_forest":
        folds = materialize(stratified_folds(d, p.get("cv", 3), group=(), seed=seed))
        models = []
        for f in range(p.get("cv", 3)):
            m = M.random_forest(folds.where(F.col("fold") != f), p.get("num_trees", 300), p.get("max_depth", 12), p.get("min_leaf", 2), weight=weight, seed=seed)
            a, b = M.platt_fit(M.probability_of_one(m, folds.where(F.col("fold") == f)), smoothed=False)
            models.append((m, a, b))
        fitted.model = models
    elif kind in ("gbt", "categorical_boosting"):
        fitted.model = M.gradient_boosting(
            d, p.get("rounds", 250), p.get("learning_rate", 0.05), p.get("max_depth", 3), p.get("subsample", 1.0 if kind == "categorical_boosting" else 0.8),
            feature_subset=str(p.get("feature_fraction", "all")), weight=weight, seed=seed,
        )
    else:
        raise ValueError(f"unknown model kind {kind!r}")
    return fitted


# Named recipes used by the workflows ----------------------------------------

BASE = ("total_clicks", "active_days", "forumng_clicks", "resource_clicks", "num_of_prev_attempts", "gender", "region", "highest_education")
ALT = ("total_clicks", "active_days", "forumng_clicks", "studied_credits", "num_of_prev_attempts", "imd_band")


def baseline_recipes() -> list[Recipe]:
    """The six untuned baselines on all features, median/mode imputed, scaled, one-hot."""
    d = "median/mode imputation, standard scaling, one-hot encoding"
    return [
        Recipe("logistic_l2", "logistic", {"penalty": "l2", "C": 1.0}, description=d),
        Recipe("logistic_l1", "logistic", {"penalty": "l1", "C": 1.0}, description=d),
        Recipe("logistic_alpha", "logistic", {"alpha": 1e-4}, description=d),
        Recipe("knn", "knn", {"k": 15}, description=d),
        Recipe("gaussian_nb", "gaussian_nb", {}, description=d),
        Recipe("bagged_logistic", "bagged_logistic", {"n_models": 10, "C": 1.0}, description=d),
    ]


# Search spaces of the tuned pipelines (full grids).
GRIDS = {
    "calibrated_forest": {"num_trees": [200, 400], "max_depth": [8, 12, 30], "min_leaf": [1, 2, 4], "min_split": [2, 5, 10]},
    "gradient_boosting": {"rounds": [150, 250, 350], "learning_rate": [0.03, 0.05, 0.1], "max_depth": [2, 3, 4], "subsample": [0.8, 1.0]},
    "weighted_logistic": {"C": [0.01, 0.1, 1.0, 10.0]},
    "weighted_forest": {"num_trees": [250, 500], "max_depth": [10, 16, 30], "min_leaf": [1, 2, 4], "min_split": [2, 5, 10]},
    "categorical_boosting": {"max_depth": [4, 6, 8], "learning_rate": [0.03, 0.05, 0.1], "rounds": [300, 500, 700], "leaf_l2": [1, 3, 5, 7]},
    "knn": {"k": [11, 21, 31], "weights": ["uniform", "distance"], "metric": ["manhattan", "euclidean"]},
    "boosting_subsampled": {
        "rounds": [150, 300, 500], "max_depth": [3, 4, 6], "learning_rate": [0.03, 0.05, 0.1],
        "subsample": [0.8, 0.9, 1.0], "feature_fraction": [0.8, 0.9, 1.0],
    },
}


def tuned_recipes() -> list[Recipe]:
    """The seven tuned pipelines with their feature sets."""
    return [
        Recipe("calibrated_forest", "calibrated_forest", {"cv": 3, "balanced": True}, BASE, description="median imputation, ordinal encoding, sigmoid calibration"),
        Recipe("gradient_boosting", "gbt", {}, BASE, description="median imputation, ordinal encoding"),
        Recipe("weighted_logistic", "logistic", {"penalty": "l2", "balanced": True}, BASE, description="median/mode imputation, standard scaling, one-hot encoding"),
        Recipe("weighted_forest", "forest", {"balanced": True}, BASE, description="median imputation, ordinal encoding"),
        Recipe("categorical_boosting", "categorical_boosting", {"balanced": True}, FEATURES, description="constant imputation, ordered target statistics"),
        Recipe("knn", "knn", {}, ALT, description="median/mode imputation, standard scaling, one-hot encoding"),
        Recipe("boosting_subsampled", "gbt", {}, ALT, description="median imputation, ordinal encoding"),
    ]


def grid_points(grid: dict) -> list[dict]:
    """All points of a grid, in a fixed order (keys sorted, values as listed)."""
    points = [{}]
    for k in sorted(grid):
        points = [{**p, k: v} for p in points for v in grid[k]]
    return points
