"""Exact evaluation metrics. Functions documented as aggregates can be used inside ``agg`` with any grouping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName, as_column
from sparkathlon.functions.numeric import band, clip, flag, safe_divide
from sparkathlon.operators.ordering import first_per_group, with_running_totals
from sparkathlon.operators.profiling import TOTAL_LABEL
from sparkathlon.operators.statistics import pearson_correlation, is_non_constant
from sparkathlon.runtime import materialize

PROBABILITY_FLOOR = 1e-7
# Points awarded for an absolute error of 0, 1, 2 and 3 whole units; larger errors score zero.
TOLERANCE_POINTS = (1.0, 1.0, 0.5, 0.25)

_COUNT_COLS = ("tp", "fp", "fn")


def confusion_counts(
    df: DataFrame, label: ColumnOrName, prediction: ColumnOrName
) -> DataFrame:
    """Count the ``rows`` for each (``truth``, ``predicted``) pair, ignoring rows where either value is missing."""
    pairs_df = df.select(
        as_column(label).alias("truth"), as_column(prediction).alias("predicted")
    ).dropna()
    return pairs_df.groupBy("truth", "predicted").agg(F.count("*").alias("rows"))


def f_score(
    tp: Column, fp: Column, fn: Column, beta: int = 1, default: float = 0.0
) -> Column:
    """Compute the F-beta score, which weights recall ``beta`` times as much as precision."""
    beta_squared = beta * beta
    return safe_divide(
        (1 + beta_squared) * tp,
        (1 + beta_squared) * tp + beta_squared * fn + fp,
        default,
    )


def _compute_rates(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": safe_divide(tp, tp + fp, 0.0),
        "recall": safe_divide(tp, tp + fn, 0.0),
        "f1": f_score(tp, fp, fn),
        "iou": safe_divide(tp, tp + fp + fn, 0.0),
    }


def _compute_class_rates(confusion_df: DataFrame) -> DataFrame:
    """Compute counts and rates for every class that appears as a label or a prediction."""
    matches_label = F.col("class_name") == F.col("truth")
    matches_prediction = F.col("class_name") == F.col("predicted")
    conditions = {
        "tp": matches_label & matches_prediction,
        "fp": ~matches_label,
        "fn": ~matches_prediction,
    }
    counts_df = (
        confusion_df.withColumn(
            "class_name", F.explode(F.array_distinct(F.array("truth", "predicted")))
        )
        .groupBy("class_name")
        .agg(
            *(
                F.sum(F.col("rows") * flag(condition)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    return counts_df.withColumns(_compute_rates(*map(F.col, _COUNT_COLS)))


def _support_weighted_mean(rate_col: str) -> Column:
    support = F.col("tp") + F.col("fn")
    return safe_divide(F.sum(F.col(rate_col) * support), F.sum(support), 0.0)


def class_scores(confusion_df: DataFrame) -> DataFrame:
    """Compute per-class counts, precision, recall, F1 and IoU, plus micro, macro and weighted averages."""
    class_rates_df = _compute_class_rates(confusion_df)
    total_counts = [F.zeroifnull(F.sum(name)) for name in _COUNT_COLS]
    micro_rates = _compute_rates(*total_counts)
    averages = {
        "micro": micro_rates,
        "macro": {rate: F.zeroifnull(F.avg(rate)) for rate in micro_rates},
        "weighted": {rate: _support_weighted_mean(rate) for rate in micro_rates},
    }
    summary_structs = (
        F.struct(
            F.lit(scope).alias("scope"),
            F.lit(TOTAL_LABEL).alias("class_name"),
            *(
                value.alias(name)
                for name, value in (*zip(_COUNT_COLS, total_counts), *rates.items())
            ),
        )
        for scope, rates in averages.items()
    )
    summary_df = class_rates_df.agg(F.array(*summary_structs).alias("rows")).select(
        F.inline("rows")
    )
    per_class_df = class_rates_df.withColumns(
        {"scope": F.lit("class"), "class_name": F.col("class_name").cast("string")}
    )
    return summary_df.unionByName(per_class_df)


def classification_summary(
    df: DataFrame, label: ColumnOrName, prediction: ColumnOrName
) -> dict[str, float | None]:
    """Return the row count, accuracy, macro F1 and weighted F1 over rows with both a label and a prediction."""
    row_count = F.sum(F.col("tp") + F.col("fn"))
    metrics_df = _compute_class_rates(confusion_counts(df, label, prediction)).agg(
        F.zeroifnull(row_count).alias("rows"),
        safe_divide(F.sum("tp"), row_count).alias("accuracy"),
        F.avg("f1").alias("macro_f1"),
        F.when(row_count > 0, _support_weighted_mean("f1")).alias("weighted_f1"),
    )
    return metrics_df.first().asDict()


def accuracy(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Aggregate: the fraction of correct predictions among rows where both values are non-null."""
    return F.avg((as_column(label) == as_column(prediction)).cast("int"))


def binary_confusion_counts(
    label: ColumnOrName, prediction: ColumnOrName
) -> tuple[Column, Column, Column, Column]:
    """Aggregates: true positives, false positives, false negatives and true negatives of two 0/1 columns."""
    label = as_column(label)
    prediction = as_column(prediction)
    return tuple(
        F.count_if((label == actual) & (prediction == predicted))
        for actual, predicted in ((1, 1), (0, 1), (1, 0), (0, 0))
    )


def matthews_corrcoef(tp: Column, fp: Column, fn: Column, tn: Column) -> Column:
    """Compute the Matthews correlation coefficient from confusion counts, or 0 if it is undefined."""
    tp, fp, fn, tn = (count.cast("double") for count in (tp, fp, fn, tn))
    return safe_divide(
        tp * tn - fp * fn, F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)), 0.0
    )


def log_loss(label: ColumnOrName, probability: ColumnOrName) -> Column:
    """Aggregate: the mean log loss for a 0/1 label, with probabilities clipped away from 0 and 1."""
    clipped_prob = clip(probability, PROBABILITY_FLOOR, 1 - PROBABILITY_FLOOR)
    return F.avg(
        -F.log(
            F.when(as_column(label) == 1, clipped_prob).when(
                as_column(label) == 0, 1 - clipped_prob
            )
        )
    )


def cross_entropy(class_index: ColumnOrName, probabilities: ColumnOrName) -> Column:
    """Aggregate: the mean negative log probability of the true class, given by its 0-based ``class_index``."""
    return F.avg(
        -F.log(clip(F.get(probabilities, class_index), PROBABILITY_FLOOR, 1.0))
    )


def roc_auc(
    df: DataFrame,
    label: ColumnOrName,
    score: ColumnOrName,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Compute each group's ``auc``: the fraction of correctly ranked (positive, negative) pairs, ties counting half.

    Avoids generating the pairs by comparing the positives at each distinct score with a running count of negatives.
    """
    label = as_column(label)
    valid_df = df.filter(label.isin(0, 1) & as_column(score).isNotNull())
    counts_df = valid_df.groupBy(*group_by, as_column(score).alias("_score")).agg(
        F.count_if(label == 1).cast("double").alias("positives"),
        F.count_if(label == 0).cast("double").alias("negatives"),
    )
    cumulative_df = with_running_totals(
        materialize(counts_df), ["_score"], group_by, so_far={"through": "negatives"}
    )
    u_statistic = F.sum(
        F.col("positives") * (F.col("through") - F.col("negatives") / 2)
    )
    return cumulative_df.groupBy(*group_by).agg(
        safe_divide(u_statistic, F.sum("positives") * F.sum("negatives")).alias("auc")
    )


def find_threshold_for_positive_rate(
    df: DataFrame,
    label_col: str,
    score_col: str,
    target_rate: float,
    group_by: Sequence[str],
    num_steps: int = 100,
) -> DataFrame:
    """Find each group's ``threshold`` whose ``positive_share`` is closest to ``target_rate``, along with its ``mcc``.

    Scores must be in [0, 1], and candidate thresholds are multiples of ``1 / num_steps``. Scores are bucketed by the
    highest threshold they meet, so a single scan evaluates all thresholds.
    """
    nearest_step = F.round(F.col(score_col) * num_steps).cast("int")
    floor_step = nearest_step - flag(nearest_step / num_steps > F.col(score_col))
    counts_df = df.groupBy(*group_by, floor_step.alias("step")).agg(
        F.count_if(F.col(label_col) == 1).alias("positives"),
        F.count_if(F.col(label_col) == 0).alias("negatives"),
    )
    meets_threshold = flag(F.col("step") >= F.col("tried"))
    tp = F.sum(F.col("positives") * meets_threshold)
    fp = F.sum(F.col("negatives") * meets_threshold)
    fn = F.sum("positives") - tp
    tn = F.sum("negatives") - fp
    candidates_df = (
        counts_df.withColumn("tried", F.explode(F.sequence(F.lit(0), F.lit(num_steps))))
        .groupBy(*group_by, (F.col("tried") / num_steps).alias("threshold"))
        .agg(
            ((tp + fp) / (tp + fp + fn + tn)).alias("positive_share"),
            matthews_corrcoef(tp, fp, fn, tn).alias("mcc"),
        )
    )
    return first_per_group(
        candidates_df,
        [F.abs(F.col("positive_share") - target_rate), "threshold"],
        group_by,
    )


def mean_absolute_error(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Aggregate: the mean absolute error over rows where both values are non-null."""
    return F.avg(F.abs(as_column(label) - as_column(prediction)))


def mean_squared_error(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Aggregate: the mean squared error over rows where both values are non-null."""
    error = as_column(label) - as_column(prediction)
    return F.avg(error * error)


def r_squared(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Aggregate: the coefficient of determination, 1 - MSE / label variance; null if the label is constant."""
    return F.when(
        is_non_constant(label),
        1 - F.try_divide(mean_squared_error(label, prediction), F.var_pop(label)),
    )


def correlation_blend(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Aggregate: 50 * (|Pearson correlation| + max(R-squared, 0)), treating undefined terms as 0."""
    return 50 * (
        F.zeroifnull(F.abs(pearson_correlation(label, prediction)))
        + F.greatest(r_squared(label, prediction), F.lit(0.0))
    )


def tolerance_points(
    label: ColumnOrName, prediction: ColumnOrName, unit: float = 1.0
) -> Column:
    """Aggregate: the total ``TOLERANCE_POINTS`` awarded, with absolute errors measured in whole ``unit`` steps."""
    scaled_error = F.abs(as_column(label) - as_column(prediction)) / unit
    return F.sum(
        band(
            scaled_error, range(1, len(TOLERANCE_POINTS) + 1), (*TOLERANCE_POINTS, 0.0)
        )
    )


def adjusted_rand(confusion_df: DataFrame) -> float:
    """Compute the adjusted Rand index from :func:`confusion_counts` output, or 1 if its denominator is 0."""
    grouping_sets = [("truth", "predicted"), ("truth",), ("predicted",), ()]
    sizes_df = confusion_df.groupingSets(grouping_sets, "truth", "predicted").agg(
        F.grouping_id().alias("margin"),
        F.sum("rows").cast("decimal(18,0)").alias("size"),
    )
    pair_counts = dict(
        sizes_df.groupBy("margin")
        .agg(F.sum(F.col("size") * (F.col("size") - 1)))
        .collect()
    )
    joint_pairs, label_pairs, prediction_pairs, total_pairs = (
        int(pair_counts.get(grouping_id) or 0)
        for grouping_id in range(len(grouping_sets))
    )
    marginal_product = label_pairs * prediction_pairs
    denominator = total_pairs * (label_pairs + prediction_pairs) - 2 * marginal_product
    return (
        2 * (total_pairs * joint_pairs - marginal_product) / denominator
        if denominator
        else 1.0
    )


def top_confusion_cells(confusion_df: DataFrame, side: str, top_n: int) -> DataFrame:
    """Return the ``top_n`` confusion matrix cells by row count for each value of ``side`` ('truth' or 'predicted')."""
    window = Window.partitionBy(side).orderBy(F.desc("rows"), "truth", "predicted")
    return (
        confusion_df.withColumn("_place", F.row_number().over(window))
        .filter(F.col("_place") <= top_n)
        .drop("_place")
    )
