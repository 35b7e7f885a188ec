"""Model evaluation: confusion counts and metrics computed from the ``win`` and ``prediction`` columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    floor,
    inline,
    least,
    lit,
    when,
)

from rolescout.functions import metrics
from rolescout.functions.columns import index_of_string, record
from rolescout.operators.leagues import with_leagues
from rolescout.operators.ranks import top_per_group
from rolescout.schema import FAMILIES, FEATURES


def with_metrics(counts_df: DataFrame) -> DataFrame:
    """Add ``num_rows``, ``accuracy`` and ``f1`` to confusion counts."""
    return counts_df.withColumns(
        {
            "num_rows": metrics.confusion_total(),
            "accuracy": metrics.accuracy(),
            "f1": metrics.win_class_f1(),
        }
    )


def evaluate(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute confusion counts and metrics per group."""
    return with_metrics(scored_df.groupBy(*group_cols).agg(*metrics.confusion_counts()))


def evaluate_by_league(scored_df: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Compute confusion counts and metrics per league, pre-aggregating by game to shrink the metadata join."""
    game_counts_df = scored_df.groupBy("game_id").agg(*metrics.confusion_counts())
    agg_exprs = [F.sum(cell).alias(cell) for cell in metrics.CONFUSION_CELLS]
    return with_metrics(
        with_leagues(game_counts_df, metadata_df).groupBy("league_name").agg(*agg_exprs)
    )


def calibration(
    scored_df: DataFrame, keys: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute mean probability and win rate per group and ``bin``, plus each group's expected calibration error."""
    bin_index = (
        least(floor(num_bins * col("probability")), lit(num_bins - 1))
        .cast("int")
        .alias("bin")
    )
    bins_df = scored_df.groupBy(*keys, bin_index).agg(
        count("*").alias("num_rows"),
        avg("probability").alias("mean_probability"),
        avg("win").alias("win_rate"),
    )
    error = F.abs(col("win_rate") - col("mean_probability")) * col("num_rows")
    window = Window.partitionBy(*keys)
    return bins_df.withColumn(
        "calibration_error", F.sum(error).over(window) / F.sum("num_rows").over(window)
    )


def select_best_family_per_role(results_df: DataFrame) -> DataFrame:
    """Select the model family with the highest ``f1`` per role. Break ties by ``FAMILIES`` order, simplest first."""
    order_by = [desc("f1"), index_of_string(FAMILIES, col("family"))]
    return top_per_group(results_df, "place", order_by, ["role"], 1).drop("place")


def pivot_family_metrics(results_df: DataFrame) -> DataFrame:
    """Pivot to one row per role, with accuracy and F1 columns for each model family."""
    agg_exprs = [F.max(name).alias(name) for name in ("accuracy", "f1")]
    return results_df.groupBy("role").pivot("family", list(FAMILIES)).agg(*agg_exprs)


def unpivot_confusion_counts(counts_df: DataFrame) -> DataFrame:
    """Unpivot to one row per role, model family and confusion matrix cell, including zero counts."""
    cells = [
        record(
            actual=lit(actual),
            predicted=lit(predicted),
            family=col("family"),
            row_count=col(name),
        )
        for name, (actual, predicted) in metrics.CONFUSION_CELLS.items()
    ]
    return counts_df.select("role", inline(array(*cells)))


def error_profile(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compute the mean of each feature per role, outcome and prediction."""
    keys = ["role", "win", "prediction"]
    means_df = df.groupBy(*keys).agg(
        count("*").alias("num_rows"), *(avg(name).alias(name) for name in features)
    )
    profile_df = means_df.unpivot(
        [*keys, "num_rows"], list(features), "feature", "mean_value"
    )
    return profile_df.select(*keys, "feature", "num_rows", "mean_value")


def find_most_confident_errors(scored_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each role's most confident false positives and false negatives, with ``error_kind`` and ``place``."""
    is_loss = col("win") == 0
    probability = col("probability")
    errors_df = scored_df.filter(col("win") != col("prediction")).withColumn(
        "error_kind", when(is_loss, "false_positive").otherwise("false_negative")
    )
    confidence_order = [
        when(is_loss, -probability).otherwise(probability),
        col("row_id"),
    ]
    return top_per_group(
        errors_df, "place", confidence_order, ["role", "error_kind"], top_n
    )
