"""Evaluation of prediction tables.

A prediction table has group columns (cutoff, model, fold, ...), a 0/1
``label`` and a ``score``. Every operator takes the group columns as a
parameter, so one job evaluates all cutoffs, models and folds together.
Curves and AUC aggregate to one row per distinct score first and use
bucketed running sums (:mod:`clicksight.operators.ordered`), never a window
holding a whole group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicksight.functions.columns import classify, round_half_even
from clicksight.operators.joins import bounded_broadcast
from clicksight.operators.ordered import prefix_sums
from clicksight.session import materialize

# Smallest positive double step at 1.0; scores are clipped by it in log loss.
MACHINE_EPSILON = 2.220446049250313e-16

METRICS = ("accuracy", "precision", "recall", "f1", "auc")


def _g(group: Sequence[str]) -> list[str]:
    return list(group)


def confusion_matrix(
    pred: DataFrame, group: Sequence[str] = ("cutoff",), threshold: float = 0.5, label: str = "label", score: str = "score"
) -> DataFrame:
    """TN, FP, FN, TP per group; prediction is 1 when score >= threshold."""
    y = F.col(label)
    p = classify(score, threshold)
    return pred.groupBy(*_g(group)).agg(
        F.count_if((y == 0) & (p == 0)).cast("bigint").alias("tn"),
        F.count_if((y == 0) & (p == 1)).cast("bigint").alias("fp"),
        F.count_if((y == 1) & (p == 0)).cast("bigint").alias("fn"),
        F.count_if((y == 1) & (p == 1)).cast("bigint").alias("tp"),
    )


def _safe(num: F.Column, den: F.Column) -> F.Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    """Accuracy, precision, recall, specificity and F1 for class 1 from counts.

    Precision, recall and F1 are 0.0 on a zero denominator; specificity is
    NULL when there are no negatives.
    """
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    rows = tp + fp + fn + tn
    return counts.withColumns(
        {
            "accuracy": _safe(tp + tn, rows),
            "precision": _safe(tp, tp + fp),
            "recall": _safe(tp, tp + fn),
            "specificity": F.when((tn + fp) == 0, F.lit(None).cast("double")).otherwise(tn.cast("double") / (tn + fp)),
            "f1": _safe(2 * tp, 2 * tp + fp + fn),
        }
    )


def classification_metrics(
    pred: DataFrame, group: Sequence[str] = ("cutoff",), threshold: float = 0.5, label: str = "label", score: str = "score"
) -> DataFrame:
    counts = confusion_matrix(pred, group, threshold, label, score)
    return metrics_from_counts(counts).select(*_g(group), "accuracy", "precision", "recall", "specificity", "f1")


def log_loss(
    pred: DataFrame, group: Sequence[str] = ("cutoff",), eps: float = MACHINE_EPSILON, label: str = "label", score: str = "score"
) -> DataFrame:
    """Mean negative log likelihood with scores clipped to [eps, 1 - eps]."""
    p = F.least(F.greatest(F.col(score).cast("double"), F.lit(eps)), F.lit(1.0 - eps))
    y = F.col(label).cast("double")
    return pred.groupBy(*_g(group)).agg(F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"))


def score_distribution(pred: DataFrame, group: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """One row per group and distinct score: positives and negatives at it."""
    return (
        pred.where(F.col(score).isNotNull() & F.col(label).isin(0, 1))
        .groupBy(*_g(group), F.col(score).cast("double").alias("score"))
        .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    )


def _ascending_cums(pred: DataFrame, group: Sequence[str], label: str, score: str) -> DataFrame:
    """Distinct scores with class totals and inclusive ascending cumulative counts.

    Columns: group, score, pos, neg, pos_cum, neg_cum, rank_cum (1-based
    ascending rank of the distinct score), P, N and K (distinct scores).
    """
    dist = materialize(score_distribution(pred, group, label, score).withColumn("rank", F.lit(1)))
    key = _g(group)
    dist = prefix_sums(dist, key, ["score"], ["pos", "neg", "rank"])
    if not key:
        dist = dist.withColumn("__all", F.lit(0))
        key = ["__all"]
    totals = dist.groupBy(*key).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.sum("rank").alias("K"))
    out = dist.join(totals, key, "inner")
    return out.drop("__all") if key == ["__all"] else out


def roc_auc(pred: DataFrame, group: Sequence[str] = ("cutoff",), label: str = "label", score: str = "score") -> DataFrame:
    """Exact AUC per group; tied scores count one half; NULL when a class is absent."""
    d = _ascending_cums(pred, group, label, score)
    neg_below = F.col("neg_cum") - F.col("neg")
    per = d.groupBy(*_g(group)).agg(
        F.sum(F.col("pos") * (neg_below + F.col("neg") / 2.0)).alias("__num"),
        F.first("P").alias("P"),
        F.first("N").alias("N"),
    )
    return per.select(
        *_g(group),
        F.when((F.col("P") == 0) | (F.col("N") == 0), F.lit(None).cast("double"))
        .otherwise(F.col("__num") / (F.col("P").cast("double") * F.col("N").cast("double")))
        .alias("auc"),
    )


def staged_roc_auc(pred: DataFrame, stages: str, label: str = "label", n_ranges: int = 64) -> DataFrame:
    """Exact AUC of each element of the array ``stages``: ``stage`` (from 1) and ``auc``, as :func:`roc_auc`.

    For models scored after each of many steps. Rows are counted per stage and
    distinct score in large blocks, which meet by stage and range of scores, so
    no task holds all rows of a stage and no row is written out once per stage.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            scores = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            y = batch.column(0).to_numpy(zero_copy_only=False)
            found = []
            for stage, own in enumerate(scores.T, 1):
                values, place = np.unique(own, return_inverse=True)
                counts = np.stack([values, *(np.bincount(place, y == c, len(values)) for c in (1, 0))])
                # Any rising function of the score makes ranges.
                ranges = np.minimum(n_ranges / (1 + np.exp(-np.clip(values, -30, 30))), n_ranges - 1).astype(int)
                starts = np.unique(ranges, return_index=True)[1]
                found += [(stage, int(ranges[i]), part.tobytes()) for i, part in zip(starts, np.split(counts, starts[1:], axis=1))]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found)], ["stage", "range", "counts"])

    @F.udf("struct<pos: double, neg: double, below: double>")
    def merged(parts):
        values, pos, neg = np.concatenate([np.frombuffer(part).reshape(3, -1) for part in parts], axis=1)
        place = np.unique(values, return_inverse=True)[1]
        pos, neg = np.bincount(place, pos), np.bincount(place, neg)
        return float(pos.sum()), float(neg.sum()), float(pos @ (np.cumsum(neg) - neg / 2))

    counted = pred.select(F.col(label).cast("int"), stages).mapInArrow(blocks, "stage bigint, range bigint, counts binary")
    ranges = counted.groupBy("stage", "range").agg(merged(F.collect_list("counts")).alias("own")).select("stage", "range", "own.*")
    # One row per stage and range, however many rows were scored.
    lower = Window.partitionBy("stage").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    pairs = F.col("below") + F.col("pos") * F.coalesce(F.sum("neg").over(lower), F.lit(0.0))
    sums = ranges.select("stage", "pos", "neg", pairs.alias("pairs")).groupBy("stage").agg(*(F.sum(c).alias(c) for c in ("pos", "neg", "pairs")))
    return sums.select("stage", F.try_divide("pairs", F.col("pos") * F.col("neg")).alias("auc"))


def threshold_sweep(pred: DataFrame, group: Sequence[str] = ("cutoff",), label: str = "label", score: str = "score") -> DataFrame:
    """Precision, recall and F1 at every distinct score used as an inclusive threshold."""
    d = _ascending_cums(pred, group, label, score)
    tp = F.col("P") - F.col("pos_cum") + F.col("pos")
    fp = F.col("N") - F.col("neg_cum") + F.col("neg")
    out = d.select(
        *_g(group),
        F.col("score").alias("threshold"),
        tp.cast("bigint").alias("tp"),
        fp.cast("bigint").alias("fp"),
        (F.col("P") - tp).cast("bigint").alias("fn"),
    )
    t, f, n = F.col("tp"), F.col("fp"), F.col("fn")
    return out.withColumns(
        {
            "precision": _safe(t, t + f),
            "recall": _safe(t, t + n),
            "f1": _safe(2 * t, 2 * t + f + n),
        }
    )


def best_threshold(
    pred: DataFrame,
    group: Sequence[str] = ("cutoff",),
    label: str = "label",
    score: str = "score",
    default: float = 0.5,
    groups: DataFrame | None = None,
) -> DataFrame:
    """The threshold with the highest F1 per group; the lowest wins a tie.

    Groups with no candidate score get ``default`` and a NULL F1; pass
    ``groups`` to list groups that may have none.
    """
    sweep = threshold_sweep(pred, group, label, score)
    best = sweep.groupBy(*_g(group)).agg(
        F.max_by(F.struct("threshold", "f1"), F.struct(F.col("f1"), -F.col("threshold"))).alias("__b")
    ).select(*_g(group), F.col("__b.threshold").alias("threshold"), F.col("__b.f1").alias("f1"))
    if groups is None:
        groups = pred.select(*_g(group)).distinct()
    return groups.join(best, _g(group), "left").select(
        *_g(group), F.coalesce(F.col("threshold"), F.lit(float(default))).alias("threshold"), F.col("f1")
    )


def operating_point(sweep: DataFrame, group: Sequence[str] = ("cutoff",), target: float = 0.5) -> DataFrame:
    """The sweep point whose threshold is nearest ``target``; the lower threshold wins a tie."""
    pick = F.min_by(
        F.struct("threshold", "precision", "recall"),
        F.struct(F.abs(F.col("threshold") - F.lit(float(target))), F.col("threshold")),
    )
    return sweep.groupBy(*_g(group)).agg(pick.alias("__p")).select(
        *_g(group), F.col("__p.threshold").alias("threshold"), F.col("__p.precision").alias("precision"), F.col("__p.recall").alias("recall")
    )


def roc_curve(pred: DataFrame, group: Sequence[str] = ("cutoff",), label: str = "label", score: str = "score", drop_intermediate: bool = True) -> DataFrame:
    """ROC points (fpr, tpr) per distinct score, descending, with (0, 0) first.

    Points whose fp and tp steps are equal before and after them (collinear)
    are dropped, except the first and last. Neighbours are found by joining
    on the point index, so no window holds a whole curve.
    """
    key = _g(group)
    d = _ascending_cums(pred, group, label, score)
    pts = materialize(
        d.select(
            *key,
            F.col("score").alias("threshold"),
            (F.col("N") - F.col("neg_cum") + F.col("neg")).alias("fp"),
            (F.col("P") - F.col("pos_cum") + F.col("pos")).alias("tp"),
            (F.col("K") - F.col("rank_cum")).alias("idx"),
            "P",
            "N",
        )
    )
    if drop_intermediate:
        prev = pts.select(*key, (F.col("idx") + 1).alias("idx"), F.col("fp").alias("fp_prev"), F.col("tp").alias("tp_prev"))
        nxt = pts.select(*key, (F.col("idx") - 1).alias("idx"), F.col("fp").alias("fp_next"), F.col("tp").alias("tp_next"))
        joined = pts.join(prev, key + ["idx"], "left").join(nxt, key + ["idx"], "left")
        collinear = (
            F.col("fp_prev").isNotNull()
            & F.col("fp_next").isNotNull()
            & ((F.col("fp") - F.col("fp_prev")) == (F.col("fp_next") - F.col("fp")))
            & ((F.col("tp") - F.col("tp_prev")) == (F.col("tp_next") - F.col("tp")))
        )
        kept = materialize(joined.where(~collinear).drop("fp_prev", "tp_prev", "fp_next", "tp_next").withColumn("__one", F.lit(1)))
        kept = prefix_sums(kept, key, ["idx"], ["__one"]).withColumn("point", F.col("__one_cum").cast("int"))
    else:
        kept = pts.withColumn("point", (F.col("idx") + 1).cast("int"))
    kept = kept.select(*key, "point", "threshold", "fp", "tp", "P", "N")
    origin = pts.where(F.col("idx") == 0).select(
        *key, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0).cast("bigint").alias("fp"), F.lit(0).cast("bigint").alias("tp"), "P", "N",
    )
    return kept.unionByName(origin).select(
        *key,
        F.col("point").cast("int"),
        "threshold",
        F.when(F.col("N") == 0, F.lit(None).cast("double")).otherwise(F.col("fp") / F.col("N")).alias("fpr"),
        F.when(F.col("P") == 0, F.lit(None).cast("double")).otherwise(F.col("tp") / F.col("P")).alias("tpr"),
    )


def tag_errors(pred: DataFrame, threshold: float | str = 0.5, label: str = "label", score: str = "score") -> DataFrame:
    """Add y_true, y_pred, probability, threshold, error_type and distance_from_threshold.

    ``threshold`` is a number or the name of a per-row threshold column.
    """
    t = F.col(threshold).cast("double") if isinstance(threshold, str) else F.lit(float(threshold))
    y = F.col(label)
    p = classify(score, t)
    etype = (
        F.when(y.isNull() | F.col(score).isNull(), F.lit("Unknown"))
        .when((y == 1) & (p == 1), F.lit("TP"))
        .when((y == 0) & (p == 0), F.lit("TN"))
        .when((y == 0) & (p == 1), F.lit("FP"))
        .when((y == 1) & (p == 0), F.lit("FN"))
        .otherwise(F.lit("Unknown"))
    )
    return pred.withColumns(
        {
            "y_true": y.cast("int"),
            "y_pred": p,
            "probability": F.col(score).cast("double"),
            "threshold": t,
            "error_type": etype,
            "distance_from_threshold": F.abs(F.col(score).cast("double") - t),
        }
    )


def error_summary(tagged: DataFrame, group: Sequence[str] = ("cutoff",)) -> DataFrame:
    """Per group: rows, TP, TN, FP, FN; FP and FN as shares of all rows."""
    e = F.col("error_type")
    per = tagged.groupBy(*_g(group)).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        *[F.count_if(e == k).cast("bigint").alias(k.lower()) for k in ("TP", "TN", "FP", "FN")],
    )
    return per.withColumns({"fp_share": F.col("fp") / F.col("rows"), "fn_share": F.col("fn") / F.col("rows")})


def subgroup_errors(tagged: DataFrame, subgroup: str = "highest_education", group: Sequence[str] = ("cutoff",)) -> DataFrame:
    """Per group and subgroup value: zero-filled error counts, total and shares."""
    e = F.col("error_type")
    per = (
        tagged.where(F.col(subgroup).isNotNull())
        .groupBy(*_g(group), F.col(subgroup).cast("string").alias("group_value"))
        .agg(*[F.count_if(e == k).cast("bigint").alias(k.lower()) for k in ("TP", "TN", "FP", "FN")])
    )
    total = F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")
    return per.withColumn("total", total.cast("bigint")).withColumns(
        {"fp_share": _safe(F.col("fp"), F.col("total")), "fn_share": _safe(F.col("fn"), F.col("total"))}
    )


def mistake_profile(
    tagged: DataFrame,
    cols: Sequence[str] = ("total_clicks", "active_days", "num_of_prev_attempts", "studied_credits"),
    group: Sequence[str] = ("cutoff",),
    places: int = 2,
) -> DataFrame:
    """Medians of key columns among false positives and false negatives."""
    return (
        tagged.where(F.col("error_type").isin("FP", "FN"))
        .groupBy(*_g(group), "error_type")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            *[round_half_even(F.percentile(F.col(c).cast("double"), 0.5), places).alias(c) for c in cols],
        )
    )


def fold_metrics(pred: DataFrame, group: Sequence[str], threshold: float | None = 0.5, label: str = "label", score: str = "score") -> DataFrame:
    """Accuracy, precision, recall, F1 at ``threshold`` (or a ``threshold`` column) and AUC per group."""
    if threshold is None:
        counts_src = pred
        p = classify(score, F.col("threshold"))
        y = F.col(label)
        counts = counts_src.groupBy(*_g(group)).agg(
            F.count_if((y == 0) & (p == 0)).alias("tn"),
            F.count_if((y == 0) & (p == 1)).alias("fp"),
            F.count_if((y == 1) & (p == 0)).alias("fn"),
            F.count_if((y == 1) & (p == 1)).alias("tp"),
        )
    else:
        counts = confusion_matrix(pred, group, threshold, label, score)
    m = metrics_from_counts(counts).select(*_g(group), "accuracy", "precision", "recall", "f1")
    return m.join(roc_auc(pred, group, label, score), _g(group), "left")


def summarize_folds(per_fold: DataFrame, group: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Unweighted mean and population deviation of each metric across folds."""
    aggs = []
    for m in metrics:
        aggs += [F.avg(m).alias(f"{m}_mean"), F.stddev_pop(m).alias(f"{m}_std")]
    return per_fold.groupBy(*_g(group)).agg(*aggs)


def rounded(df: DataFrame, cols: Sequence[str], places: int = 4) -> DataFrame:
    return df.withColumns({c: round_half_even(c, places) for c in cols})
