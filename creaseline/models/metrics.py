"""Binary classification metrics. Inputs have a 0/1 `label`, and a 0/1 `predicted` or a score."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.basic import alias_columns, safe_divide, record
from creaseline.operators.ordered import with_running_sums
from creaseline.runtime import materialize

CONFUSION_CELLS = ("tn", "fp", "fn", "tp")
RANDOM_BASELINE = 0.5


def confusion_counts(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix counts and accuracy, with 1 as the positive class."""
    cell_index = 2 * F.col("label") + F.col("predicted")
    counts = (
        F.count_if(cell_index == i).alias(name)
        for i, name in enumerate(CONFUSION_CELLS)
    )
    accuracy = safe_divide(F.col("tn") + F.col("tp"), sum(map(F.col, CONFUSION_CELLS)))
    return scored_df.groupBy(*group_cols).agg(*counts).withColumn("accuracy", accuracy)


def confusion_matrix(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Extend `confusion_counts` with accuracy above chance and per-class error rates."""
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    return confusion_counts(scored_df, group_cols).withColumns(
        {
            "above_chance": F.col("accuracy") - RANDOM_BASELINE,
            "loss_error_rate": F.try_divide(fp, tn + fp),
            "win_error_rate": F.try_divide(fn, fn + tp),
        }
    )


def precision_recall_f1(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    """Return precision, recall and F1 for one class, each defaulting to 0 when undefined."""
    return {
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }


def classification_report(scored_df: DataFrame) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus macro and weighted averages."""
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    loss_metrics = precision_recall_f1(tn, fn, fp)
    win_metrics = precision_recall_f1(tp, fp, fn)
    losses, wins = tn + fp, fn + tp
    macro_avg = {
        name: (loss_metrics[name] + win_metrics[name]) / 2 for name in win_metrics
    }
    weighted_avg = {
        n: safe_divide(losses * loss_metrics[n] + wins * win_metrics[n], losses + wins)
        for n in win_metrics
    }
    report_rows = F.array(
        record(label=F.lit("loss"), **loss_metrics, support=losses),
        record(label=F.lit("win"), **win_metrics, support=wins),
        record(label=F.lit("macro_avg"), **macro_avg, support=losses + wins),
        record(label=F.lit("weighted_avg"), **weighted_avg, support=losses + wins),
    )
    return confusion_counts(scored_df).select(F.inline(report_rows), "accuracy")


def _count_labels_by_score(
    scored_df: DataFrame, score_col: str, group_cols: Sequence[str], times: Column
) -> DataFrame:
    """Count wins and losses per distinct score, negating scores so that the highest sorts first."""
    counts = alias_columns(
        wins=F.sum(times * F.col("label")), losses=F.sum(times * (1 - F.col("label")))
    )
    return materialize(
        scored_df.groupBy(*group_cols, (-F.col(score_col)).alias("negated")).agg(
            *counts
        )
    )


def _roc_points(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    sum_exprs = {"point": F.lit(1), "tp": F.col("wins"), "fp": F.col("losses")}
    return with_running_sums(counts_df, group_cols, ["negated"], **sum_exprs)


def _auc_expr() -> Column:
    """Aggregate ROC points into AUC: the probability that a win outscores a loss (ties as 0.5)."""
    concordant_pairs = F.sum(F.col("losses") * (F.col("tp") - F.col("wins") / 2))
    total_pairs = F.sum("wins").cast("double") * F.sum("losses")
    return F.coalesce(
        F.try_divide(concordant_pairs, total_pairs), F.lit(RANDOM_BASELINE)
    ).alias("auc")


def roc_auc(
    scored_df: DataFrame,
    score_col: str,
    group_cols: Sequence[str] = (),
    times: str | None = None,
) -> DataFrame:
    """Compute the exact ROC AUC per group, or 0.5 for a group with only one class.

    `times` optionally names a column of frequency weights.
    """
    counts_df = _count_labels_by_score(
        scored_df, score_col, group_cols, F.col(times) if times else F.lit(1)
    )
    return _roc_points(counts_df, group_cols).groupBy(*group_cols).agg(_auc_expr())


def roc_curve(scored_df: DataFrame, score_col: str) -> DataFrame:
    """Return one ROC point per distinct score, numbered from the highest, with the overall AUC."""
    points_df = materialize(
        _roc_points(_count_labels_by_score(scored_df, score_col, [], F.lit(1)), [])
    )
    wins, losses, auc = points_df.agg(
        F.sum("wins"), F.sum("losses"), _auc_expr()
    ).first()
    rates = alias_columns(
        tpr=safe_divide("tp", F.lit(wins)), fpr=safe_divide("fp", F.lit(losses))
    )
    threshold = (0.0 - F.col("negated")).alias("threshold")
    return points_df.select(
        "point", threshold, "tp", "fp", *rates, F.lit(auc).alias("auc")
    )
