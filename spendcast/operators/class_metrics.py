"""Binary classification metrics for predicted customer return probabilities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    greatest,
    lit,
    log,
    try_divide,
    zeroifnull,
)

from spendcast.columns import RETURN_PROBABILITY
from spendcast.operators.ranking import with_running_totals
from spendcast.operators.scores import ACTUAL, PREDICTED, ScoreColumns
from spendcast.settings import RETURN_THRESHOLD

PROBABILITY_COLUMNS = ScoreColumns(predicted=RETURN_PROBABILITY)
# A customer is predicted to return when their probability exceeds this threshold.
DECISION_THRESHOLD = 0.5
# Lower bound on probabilities that keeps log loss finite for confidently wrong predictions.
PROBABILITY_EPSILON = 1e-15


def _get_labelled_scores(
    scores: DataFrame, columns: ScoreColumns, positive_above: float
) -> DataFrame:
    valid_pairs = columns.pairs(scores).filter(col(PREDICTED).between(0.0, 1.0))
    return valid_pairs.withColumn("positive", col(ACTUAL) > positive_above)


def classification_metrics(
    scores: DataFrame,
    columns: ScoreColumns = PROBABILITY_COLUMNS,
    positive_above: float = RETURN_THRESHOLD,
) -> DataFrame:
    """Compute confusion matrix counts, accuracy, precision, recall and F1 scores per group."""
    actual_positive = col("positive")
    predicted_positive = col(PREDICTED) > DECISION_THRESHOLD
    confusion_counts = (
        _get_labelled_scores(scores, columns, positive_above)
        .groupBy(*columns.groups)
        .agg(
            count_if(actual_positive & predicted_positive).alias("tp"),
            count_if(~actual_positive & predicted_positive).alias("fp"),
            count_if(actual_positive & ~predicted_positive).alias("fn"),
            count_if(~actual_positive & ~predicted_positive).alias("tn"),
        )
    )
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    row_count = tp + fp + fn + tn
    positive_f1, negative_f1 = (
        try_divide(2 * correct, 2 * correct + fp + fn) for correct in (tp, tn)
    )
    weighted_f1_sum = zeroifnull(positive_f1) * (tp + fn) + zeroifnull(negative_f1) * (
        tn + fp
    )
    return confusion_counts.withColumns(
        {
            "accuracy": try_divide(tp + tn, row_count),
            "class1_precision": try_divide(tp, tp + fp),
            "class1_recall": try_divide(tp, tp + fn),
            "class1_f1": positive_f1,
            "weighted_f1": try_divide(weighted_f1_sum, row_count),
        }
    )


def classifier_objectives(
    scores: DataFrame,
    columns: ScoreColumns = PROBABILITY_COLUMNS,
    positive_above: float = RETURN_THRESHOLD,
) -> DataFrame:
    """Compute exact ROC AUC, average precision and log loss per group.

    The ROC and precision-recall curves are built from cumulative row counts per distinct
    probability, which avoids both pairwise row comparisons and threshold binning.
    """
    probability = col(PREDICTED)
    positives = col("hits")
    negatives = col("misses")
    counts = (
        _get_labelled_scores(scores, columns, positive_above)
        .groupBy(*columns.groups, PREDICTED)
        .agg(
            count_if("positive").alias("hits"),
            count_if(~col("positive")).alias("misses"),
        )
    )
    cumulative_counts = with_running_totals(
        counts, columns.groups, [desc(PREDICTED)], ["hits", "misses"]
    )
    negative_fraction_below = 1 - try_divide(
        col("running_misses") - negatives / 2, "total_misses"
    )
    precision = col("running_hits") / (col("running_hits") + col("running_misses"))
    epsilon = lit(PROBABILITY_EPSILON)
    loss = -positives * log(greatest(probability, epsilon))
    loss -= negatives * log(greatest(1 - probability, epsilon))
    return cumulative_counts.groupBy(*columns.groups).agg(
        F.sum(positives + negatives).alias("row_count"),
        F.sum(positives).alias("positives"),
        try_divide(F.sum(positives * negative_fraction_below), F.sum(positives)).alias(
            "roc_area"
        ),
        try_divide(F.sum(positives * precision), F.sum(positives)).alias("pr_area"),
        (F.sum(loss) / F.sum(positives + negatives)).alias("log_loss"),
    )
