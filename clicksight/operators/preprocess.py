"""Fitted preprocessing: imputation, scaling and categorical encodings.

Every statistic is fitted on the fit rows only and stored in a small,
JSON-serialisable state (medians, modes, means, scales, vocabularies), so a
fitted preprocessor can be saved with its model and applied to any rows
later. Fitting is two aggregate passes over the fit rows; applying is a
projection of built-in expressions, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksight.operators.features import CATEGORICALS, ENTITY_KEYS, NUMERIC_FEATURES
from clicksight.operators.ordered import prefix_sums
from clicksight.operators.splits import stratified_folds

MISSING_TEXT = "Missing"


@dataclass
class PreprocessState:
    """Fitted state of a design matrix recipe."""

    numeric: list[str]
    categorical: list[str]
    impute: str = "median"          # 'median' (numbers) / 'mode' (categories), or 'constant'
    scale: bool = True
    encoding: str = "onehot"        # 'onehot', 'ordinal' or 'none'
    medians: dict = field(default_factory=dict)
    modes: dict = field(default_factory=dict)
    means: dict = field(default_factory=dict)
    scales: dict = field(default_factory=dict)
    vocab: dict = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @staticmethod
    def from_json(text: str) -> PreprocessState:
        return PreprocessState(**json.loads(text))

    # Expressions -------------------------------------------------------

    def numeric_filled(self, c: str) -> Column:
        if self.impute == "constant":
            return F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        m = self.medians.get(c)
        return F.col(c).cast("double") if m is None else F.coalesce(F.col(c).cast("double"), F.lit(float(m)))

    def numeric_value(self, c: str) -> Column:
        x = self.numeric_filled(c)
        if not self.scale:
            return x
        mean = self.means.get(c)
        sd = self.scales.get(c)
        if mean is None:
            return x
        return (x - F.lit(float(mean))) / F.lit(float(sd) if sd else 1.0)

    def category_filled(self, c: str) -> Column:
        if self.impute == "constant":
            return F.coalesce(F.col(c).cast("string"), F.lit(MISSING_TEXT))
        m = self.modes.get(c)
        return F.col(c).cast("string") if m is None else F.coalesce(F.col(c).cast("string"), F.lit(m))

    def one_hot(self, c: str) -> list[Column]:
        v = self.category_filled(c)
        return [F.coalesce((v == F.lit(x)).cast("double"), F.lit(0.0)) for x in self.vocab.get(c, [])]

    def ordinal(self, c: str) -> Column:
        vocab = self.vocab.get(c, [])
        if not vocab:
            return F.lit(-1).cast("int")
        idx = F.create_map(*[y for i, x in enumerate(vocab) for y in (F.lit(x), F.lit(i))])
        return F.coalesce(F.try_element_at(idx, self.category_filled(c)), F.lit(-1)).cast("int")

    def columns(self) -> list[Column]:
        """Design-vector elements in order: numbers, then each category's block."""
        out = [self.numeric_value(c) for c in self.numeric]
        for c in self.categorical:
            if self.encoding == "onehot":
                out += self.one_hot(c)
            elif self.encoding == "ordinal":
                out.append(self.ordinal(c).cast("double"))
        return out

    def feature_names(self) -> list[str]:
        names = list(self.numeric)
        for c in self.categorical:
            if self.encoding == "onehot":
                names += [f"{c}={x}" for x in self.vocab.get(c, [])]
            elif self.encoding == "ordinal":
                names.append(c)
        return names

    def transform(self, df: DataFrame, out: str = "features") -> DataFrame:
        """Add the design vector as ``array<double>``."""
        return df.withColumn(out, F.array(*self.columns()).cast("array<double>"))


def fit_preprocessor(
    fit_rows: DataFrame,
    numeric: Sequence[str] = NUMERIC_FEATURES,
    categorical: Sequence[str] = CATEGORICALS,
    impute: str = "median",
    scale: bool = True,
    encoding: str = "onehot",
) -> PreprocessState:
    """Fit medians, modes and vocabularies, then means and population deviations."""
    state = PreprocessState(list(numeric), list(categorical), impute, scale, encoding)
    aggs = []
    if impute == "median":
        aggs += [F.percentile(F.col(c).cast("double"), 0.5).alias(f"med__{c}") for c in numeric]
        aggs += [F.mode(F.col(c).cast("string"), True).alias(f"mode__{c}") for c in categorical]
    if encoding in ("onehot", "ordinal"):
        # Distinct values of a categorical column: bounded by its domain.
        filled_src = [F.col(c).cast("string") for c in categorical] if impute != "constant" else [
            F.coalesce(F.col(c).cast("string"), F.lit(MISSING_TEXT)) for c in categorical
        ]
        aggs += [F.array_sort(F.collect_set(v)).alias(f"voc__{c}") for c, v in zip(categorical, filled_src)]
    if aggs:
        row = fit_rows.agg(*aggs).first()
        if impute == "median":
            state.medians = {c: row[f"med__{c}"] for c in numeric}
            state.modes = {c: row[f"mode__{c}"] for c in categorical}
        if encoding in ("onehot", "ordinal"):
            state.vocab = {c: list(row[f"voc__{c}"] or []) for c in categorical}
    if scale and numeric:
        mom = fit_rows.agg(
            *[F.avg(state.numeric_filled(c)).alias(f"mean__{c}") for c in numeric],
            *[F.stddev_pop(state.numeric_filled(c)).alias(f"sd__{c}") for c in numeric],
        ).first()
        state.means = {c: mom[f"mean__{c}"] for c in numeric}
        state.scales = {c: (mom[f"sd__{c}"] if mom[f"sd__{c}"] else 1.0) for c in numeric}
    return state


def impute_constant(df: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES, categorical: Sequence[str] = CATEGORICALS) -> DataFrame:
    """NULL numbers become 0 and NULL categories ``'Missing'``; no fitted state."""
    return df.fillna(0, subset=list(numeric)).fillna(MISSING_TEXT, subset=list(categorical))


def class_weights(features: DataFrame, group: Sequence[str] = ("cutoff",), label: str = "label") -> DataFrame:
    """Balanced class weights per group: n / (2 n_k) and largest class / n_k."""
    per = features.groupBy(*group).agg(
        F.count(F.lit(1)).alias("__n"),
        F.count_if(F.col(label) == 0).alias("__n0"),
        F.count_if(F.col(label) == 1).alias("__n1"),
    )
    largest = F.greatest("__n0", "__n1")
    return per.select(
        *group,
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(k).alias(label),
                        F.col(f"__n{k}").cast("bigint").alias("rows"),
                        F.try_divide(F.col("__n").cast("double"), 2.0 * F.col(f"__n{k}")).alias("weight"),
                        F.try_divide(largest.cast("double"), F.col(f"__n{k}").cast("double")).alias("weight_largest"),
                    )
                    for k in (0, 1)
                ]
            )
        ),
    )


def with_balanced_weight(df: DataFrame, fit_flag: str | None = None, label: str = "label", out: str = "weight") -> DataFrame:
    """Attach n / (2 n_k) computed over fit rows (all rows when ``fit_flag`` is None)."""
    src = df if fit_flag is None else df.where(F.col(fit_flag))
    c = src.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("n1")).first()
    n, n1 = c["n"], c["n1"]
    n0 = n - n1
    w0 = n / (2.0 * n0) if n0 else 0.0
    w1 = n / (2.0 * n1) if n1 else 0.0
    return df.withColumn(out, F.when(F.col(label) == 1, F.lit(w1)).otherwise(F.lit(w0)))


def _long_categories(df: DataFrame, keys: Sequence[str], categorical: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    return df.select(
        *keys, *extra,
        F.inline(F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("value")) for c in categorical])),
    )


def target_encode(
    rows: DataFrame,
    fit_flag: str = "fit_row",
    categorical: Sequence[str] = CATEGORICALS,
    keys: Sequence[str] = ENTITY_KEYS,
    label: str = "label",
    k: int = 5,
    seed: int = 42,
    modes: dict | None = None,
) -> DataFrame:
    """Cross-fitted shrunken mean label per category, in long form.

    Fit rows are encoded from fit rows outside their own stratified fold;
    other rows from all fit rows. With m, v the mean and population variance
    of the labels used and m_c, v_c, n_c those of the category:
    w = n_c v / (n_c v + v_c), encoding = w m_c + (1 - w) m, or m when w is
    undefined or the category unseen. NULL categories take the fit mode.
    """
    if modes is None:
        row = rows.where(F.col(fit_flag)).agg(*[F.mode(F.col(c).cast("string"), True).alias(c) for c in categorical]).first()
        modes = {c: row[c] for c in categorical}
    filled = rows.select(
        *keys, fit_flag, label,
        *[(F.coalesce(F.col(c).cast("string"), F.lit(modes[c])) if modes.get(c) is not None else F.col(c).cast("string")).alias(c) for c in categorical],
    )
    fit = stratified_folds(filled.where(F.col(fit_flag)), k, group=(), label=label, keys=keys, seed=seed)
    fit_long = _long_categories(fit, keys, categorical, [label, "fold"])
    # Sufficient statistics per (attribute, value, fold) and per fold: small tables.
    cat_fold = fit_long.groupBy("attribute", "value", "fold").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("double")).alias("s")
    )
    fold_tot = fit.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("double")).alias("s"))
    cat_all = cat_fold.groupBy("attribute", "value").agg(F.sum("n").alias("n_all"), F.sum("s").alias("s_all"))
    tot = fold_tot.agg(F.sum("n").alias("N"), F.sum("s").alias("S")).first()
    N, S = float(tot["N"] or 0), float(tot["S"] or 0)

    def enc(n_c, s_c, n, s):
        # Binary labels: variance = p (1 - p). Divisions return NULL on a zero
        # divisor (a category may have no rows outside a row's own fold).
        m = F.try_divide(s, n)
        v = m * (1 - m)
        m_c = F.try_divide(s_c, n_c)
        v_c = m_c * (1 - m_c)
        w = F.try_divide(n_c * v, n_c * v + v_c)
        return F.when(w.isNull() | m_c.isNull(), m).otherwise(w * m_c + (1 - w) * m)

    # Out-of-fold statistics per (attribute, value, fold).
    folds = fold_tot.select(F.col("fold"), F.col("n").alias("fn"), F.col("s").alias("fs"))
    fit_enc = (
        fit_long.join(cat_all, ["attribute", "value"], "left")
        .join(cat_fold.withColumnsRenamed({"n": "n_f", "s": "s_f"}), ["attribute", "value", "fold"], "left")
        .join(folds, "fold", "left")
        .withColumn("__n", F.lit(N) - F.col("fn"))
        .withColumn("__s", F.lit(S) - F.col("fs"))
        .withColumn("__nc", F.col("n_all") - F.coalesce(F.col("n_f"), F.lit(0)))
        .withColumn("__sc", F.col("s_all") - F.coalesce(F.col("s_f"), F.lit(0.0)))
        .select(*keys, "attribute", F.lit(True).alias("fit_row"), enc(F.col("__nc").cast("double"), F.col("__sc"), F.col("__n"), F.col("__s")).alias("encoding"))
    )
    other = _long_categories(filled.where(~F.col(fit_flag)), keys, categorical)
    other_enc = other.join(cat_all, ["attribute", "value"], "left").select(
        *keys, "attribute", F.lit(False).alias("fit_row"),
        enc(F.col("n_all").cast("double"), F.col("s_all"), F.lit(N), F.lit(S)).alias("encoding"),
    )
    return fit_enc.unionByName(other_enc)


def ordered_target_stats(
    rows: DataFrame,
    fit_flag: str = "fit_row",
    categorical: Sequence[str] = CATEGORICALS,
    keys: Sequence[str] = ENTITY_KEYS,
    label: str = "label",
    prior: float = 0.5,
    seed: int = 42,
) -> DataFrame:
    """Ordered target statistics in long form.

    Fit rows, in a seeded order, see only earlier fit rows of their category:
    (positives before + prior) / (rows before + 1). Other rows see all fit
    rows of the category; unseen categories give the prior. NULL is its own
    category ``'Missing'``.
    """
    filled = rows.select(*keys, fit_flag, label, *[F.coalesce(F.col(c).cast("string"), F.lit(MISSING_TEXT)).alias(c) for c in categorical])
    long = _long_categories(filled, keys, categorical, [fit_flag, label])
    fit = long.where(F.col(fit_flag)).withColumn("__h", F.xxhash64(F.lit(int(seed)), F.lit("ordered"), *[F.col(k) for k in keys]))
    fit = fit.withColumn("__one", F.lit(1)).withColumn("__pos", F.col(label).cast("long"))
    ranked = prefix_sums(fit, ["attribute", "value"], ["__h", *keys], ["__one", "__pos"], uniform_hash=True)
    fit_enc = ranked.select(
        *keys, "attribute", F.lit(True).alias("fit_row"),
        ((F.col("__pos_cum") - F.col("__pos") + F.lit(prior)) / (F.col("__one_cum") - 1 + F.lit(1.0))).alias("encoding"),
    )
    totals = long.where(F.col(fit_flag)).groupBy("attribute", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("double")).alias("s")
    )
    other = long.where(~F.col(fit_flag)).join(totals, ["attribute", "value"], "left").select(
        *keys, "attribute", F.lit(False).alias("fit_row"),
        F.when(F.col("n").isNull(), F.lit(prior)).otherwise((F.col("s") + F.lit(prior)) / (F.col("n") + F.lit(1.0))).alias("encoding"),
    )
    return fit_enc.unionByName(other)


@dataclass
class TargetStatsState:
    """Target statistics of all fit rows, for rows scored later.

    ``table`` holds one encoding per attribute and value. It is joined by value, so a
    vocabulary of any size works; unseen values take the prior.
    """

    numeric: list[str]
    categorical: list[str]
    prior: float
    table: DataFrame

    def to_json(self) -> str:
        return json.dumps({"numeric": self.numeric, "categorical": self.categorical, "prior": self.prior}, sort_keys=True)

    @staticmethod
    def from_json(text: str, table: DataFrame) -> TargetStatsState:
        return TargetStatsState(**json.loads(text), table=table)

    def feature_names(self) -> list[str]:
        return [*self.numeric, *self.categorical]

    def transform(self, df: DataFrame, out: str = "features") -> DataFrame:
        """Add the design vector: numbers with nulls as 0, then each category's encoding."""
        columns, names = df.columns, [f"__encoding_{i}" for i in range(len(self.categorical))]
        for c, name in zip(self.categorical, names):
            own = self.table.where(F.col("attribute") == c).select(F.col("value").alias(f"{name}_value"), F.col("encoding").alias(name))
            df = df.join(own, F.coalesce(F.col(c).cast("string"), F.lit(MISSING_TEXT)) == F.col(f"{name}_value"), "left")
        numbers = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in self.numeric]
        return df.select(*columns, F.array(*numbers, *[F.coalesce(name, F.lit(self.prior)) for name in names]).alias(out))


def fit_target_stats(
    fit_rows: DataFrame,
    numeric: Sequence[str] = NUMERIC_FEATURES,
    categorical: Sequence[str] = CATEGORICALS,
    label: str = "label",
    prior: float = 0.5,
) -> TargetStatsState:
    """The encodings that :func:`ordered_target_stats` gives to rows outside the fit."""
    filled = fit_rows.select(label, *[F.coalesce(F.col(c).cast("string"), F.lit(MISSING_TEXT)).alias(c) for c in categorical])
    table = _long_categories(filled, [label], categorical).groupBy("attribute", "value").agg(
        ((F.sum(F.col(label).cast("double")) + F.lit(prior)) / (F.count(F.lit(1)) + F.lit(1.0))).alias("encoding")
    )
    return TargetStatsState(list(numeric), list(categorical), prior, table)


def wide_encodings(long_enc: DataFrame, keys: Sequence[str] = ENTITY_KEYS, categorical: Sequence[str] = CATEGORICALS, suffix: str = "_enc") -> DataFrame:
    """Turn long (keys, attribute, encoding) rows into one column per attribute."""
    return long_enc.groupBy(*keys).agg(
        *[F.max(F.when(F.col("attribute") == c, F.col("encoding"))).alias(f"{c}{suffix}") for c in categorical]
    )
