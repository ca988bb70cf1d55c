"""Model evaluation metrics over scored rows.

DataFrame metrics take ``group_cols``, the columns that identify a model, version or fold, so one pass evaluates all
groups. Rows are partially aggregated into counts and sums before the shuffle. Inputs hold the ground truth in
``label``, the predicted class or value in ``prediction``, and the probability of class 1 in ``score``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.functions.labels import binarize
from freshet.functions.numbers import safe_divide

THRESHOLD_CANDIDATES = tuple(percent / 100 for percent in range(10, 90))
PROBABILITY_EPSILON = 1e-7


def accuracy() -> Column:
    """Return an aggregate expression for the fraction of correct predictions."""
    return F.avg((F.col("prediction") == F.col("label")).cast("double"))


def mean_absolute_error(
    prediction_col: str = "prediction", label_col: str = "label"
) -> Column:
    """Return an aggregate expression for the mean absolute error between prediction and label."""
    return F.avg(F.abs(F.col(prediction_col) - F.col(label_col)))


def mean_squared_error(
    prediction_col: str = "prediction", label_col: str = "label"
) -> Column:
    """Return an aggregate expression for the mean squared error between prediction and label."""
    error = (F.col(prediction_col) - F.col(label_col)).cast("double")
    return F.avg(error * error)


def positive_class_scores() -> dict[str, Column]:
    """Return aggregate expressions for the precision, recall and F1 of class 1."""
    is_actual_positive = F.col("label") == 1
    is_predicted_positive = F.col("prediction") == 1
    return class_metrics(
        F.count_if(is_actual_positive),
        F.count_if(is_predicted_positive),
        F.count_if(is_actual_positive & is_predicted_positive),
    )


def positive_class_f1() -> Column:
    """Return an aggregate expression for the F1 of class 1, which is 0 if no label or prediction is 1."""
    return positive_class_scores()["f1_score"]


def cross_entropy(true_class_probability: Column) -> Column:
    """Return an aggregate expression for the log loss, clipping probabilities to keep the loss finite."""
    clipped = F.least(
        F.greatest(true_class_probability, F.lit(PROBABILITY_EPSILON)),
        F.lit(1 - PROBABILITY_EPSILON),
    )
    return F.avg(F.when(true_class_probability.isNotNull(), -F.log(clipped)))


def binary_true_class_probability() -> Column:
    """Return the probability that a binary model assigned to the row's true class."""
    return F.when(F.col("label") == 1, F.col("score")).otherwise(1 - F.col("score"))


def binary_confusion_counts(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the true positives, false positives, false negatives and F1 of class 1."""
    return scored_df.groupBy(*group_cols).agg(
        F.expr("count_if(label = 1 and prediction = 1) as tp"),
        F.expr("count_if(label = 0 and prediction = 1) as fp"),
        F.expr("count_if(label = 1 and prediction = 0) as fn"),
        positive_class_f1().alias("f1_score"),
    )


def regression_metrics(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, MAE, MSE, RMSE and R squared. For a constant label, R squared is 1 if every error is 0, else 0."""
    mae = mean_absolute_error()
    mse = mean_squared_error()
    r2 = F.when(F.min("label") == F.max("label"), (mae == 0).cast("double")).otherwise(
        1 - F.try_divide(mse, F.var_pop("label"))
    )
    return scored_df.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        mae.alias("mae"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        r2.alias("r2"),
    )


def confusion_counts(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per confusion matrix cell of each group, with its count ``n`` and ``share`` of the predicted class."""
    class_pairs_df = (
        _confusion_cells_by_group(scored_df, group_cols)
        .withColumn("true_class", F.explode("classes"))
        .withColumn("predicted_class", F.explode("classes"))
    )
    cell_count = _sum_cell_counts(
        "cell.label = true_class and cell.prediction = predicted_class"
    )
    share = safe_divide(
        cell_count, _sum_cell_counts("cell.prediction = predicted_class")
    )
    return class_pairs_df.select(
        *group_cols,
        "true_class",
        "predicted_class",
        cell_count.alias("n"),
        share.alias("share"),
    )


def class_counts(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``support``, ``n_predicted`` and ``n_correct`` for each ``class_id`` in the labels or predictions."""
    return (
        _confusion_cells_by_group(scored_df, group_cols)
        .withColumn("class_id", F.explode("classes"))
        .select(
            *group_cols,
            "class_id",
            _sum_cell_counts("cell.label = class_id").alias("support"),
            _sum_cell_counts("cell.prediction = class_id").alias("n_predicted"),
            _sum_cell_counts(
                "cell.label = class_id and cell.prediction = class_id"
            ).alias("n_correct"),
        )
    )


def class_metrics(
    support: Column, n_predicted: Column, n_correct: Column
) -> dict[str, Column]:
    """Compute precision, recall and F1 from the counts of a class. Undefined metrics are 0."""
    return {
        "precision_score": safe_divide(n_correct, n_predicted),
        "recall_score": safe_divide(n_correct, support),
        "f1_score": safe_divide(2 * n_correct, support + n_predicted),
    }


def build_classification_report(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    class_name: Column | None = None,
) -> DataFrame:
    """Return the metrics and support of each class, followed by 'macro avg', 'weighted avg' and 'accuracy' rows.

    ``class_name`` derives a class's ``entry`` from ``class_id`` and ``group_cols``. It defaults to the class id.
    """
    metrics = class_metrics(F.col("support"), F.col("n_predicted"), F.col("n_correct"))
    entry = F.col("class_id").cast("string") if class_name is None else class_name
    per_class_df = class_counts(scored_df, group_cols).withColumns(
        {"entry": entry, **metrics}
    )

    total_support = F.sum("support")
    aggregators = {
        "macro avg": F.avg,
        "weighted avg": lambda metric: F.sum(F.col(metric) * F.col("support"))
        / total_support,
        "accuracy": lambda _: F.sum("n_correct") / total_support,
    }
    summary_rows = [
        F.struct(
            F.lit(name).alias("entry"),
            *[agg_fn(metric).alias(metric) for metric in metrics],
            total_support.alias("support"),
        )
        for name, agg_fn in aggregators.items()
    ]
    report_rows = F.concat(
        F.collect_list(F.struct("entry", *metrics, "support")), F.array(*summary_rows)
    )
    return (
        per_class_df.groupBy(*group_cols)
        .agg(F.when(total_support > 0, report_rows).alias("lines"))
        .select(*group_cols, F.inline("lines"))
    )


def find_best_threshold(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    candidates: Sequence[float] = THRESHOLD_CANDIDATES,
) -> DataFrame:
    """Return the candidate ``threshold`` that maximizes the F1 of class 1, and its ``f1_score``. Ties go to the lowest.

    Rows are first binned by how many candidates their score exceeds, so only the histogram is exploded per candidate.
    """
    thresholds = sorted({float(candidate) for candidate in candidates})
    score = F.when(binarize(F.col("score"), thresholds[0]) == 1, F.col("score"))
    histogram_df = (
        scored_df.withColumn("score", score)
        .groupBy(
            *group_cols,
            F.expr(_count_exceeded_sql(thresholds, 0, len(thresholds))).alias(
                "n_exceeded"
            ),
        )
        .agg(F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("n_true"))
    )
    thresholds_sql = ", ".join(f"double('{threshold!r}')" for threshold in thresholds)
    f1_score = safe_divide(
        F.expr("2 * sum(if(n_exceeded > rank, n_true, 0))"),
        F.expr("sum(n_true + if(n_exceeded > rank, n, 0))"),
    )
    f1_by_threshold_df = (
        histogram_df.selectExpr(
            "*", f"posexplode(array({thresholds_sql})) as (rank, threshold)"
        )
        .groupBy(*group_cols, "threshold")
        .agg(f1_score.alias("f1_score"))
    )
    best_threshold = F.min_by("threshold", F.struct(-F.col("f1_score"), "threshold"))
    return f1_by_threshold_df.groupBy(*group_cols).agg(
        best_threshold.alias("threshold"), F.max("f1_score").alias("f1_score")
    )


def _count_exceeded_sql(thresholds: Sequence[float], low: int, high: int) -> str:
    """Build a SQL binary search that counts the sorted thresholds below ``score``. A null score gives 0."""
    if low == high:
        return str(low)
    middle = (low + high) // 2
    above_sql = _count_exceeded_sql(thresholds, middle + 1, high)
    below_sql = _count_exceeded_sql(thresholds, low, middle)
    return f"if(score > double('{thresholds[middle]!r}'), {above_sql}, {below_sql})"


def _confusion_cells_by_group(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Collect each group's non-zero confusion ``cells`` and ``classes`` into one row, bounded by the number of classes."""
    cells_df = scored_df.groupBy(*group_cols, "label", "prediction").agg(
        F.count("*").alias("n")
    )
    return cells_df.groupBy(*group_cols).agg(
        F.collect_list(F.struct("label", "prediction", "n")).alias("cells"),
        F.array_union(F.collect_set("label"), F.collect_set("prediction")).alias(
            "classes"
        ),
    )


def _sum_cell_counts(condition: str) -> Column:
    return F.expr(
        f"aggregate(cells, 0L, (total, cell) -> total + if({condition}, cell.n, 0))"
    )
