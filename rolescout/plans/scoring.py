"""Jobs that apply stored models to the feature table and evaluate their predictions. No models are trained.

Models are loaded from ``model_dir``, which defaults to ``data_dir``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from rolescout.cluster import run_concurrently, stage_to_parquet
from rolescout.functions import game_stats
from rolescout.functions.columns import index_of_string, string_at_index
from rolescout.models import RoleModels
from rolescout.operators import evaluation, scoring
from rolescout.operators.bounded import collect_bounded
from rolescout.operators.features import (
    fit_caps,
    count_objectives,
    with_derived_stats,
    with_objective_counts,
)
from rolescout.plans.features import derive_features, read_features
from rolescout.plans.ingestion import delivered_files, report_deliveries
from rolescout.schema import FEATURES, GAME_EVENTS, GAME_METADATA, PLAYER_GAMES
from rolescout.sources import deliveries
from rolescout.sources.model_tables import load_families, load_models
from rolescout.sources.results import ResultStore
from rolescout.sources.tables import read_table

# Default model family for reports that use one model per role.
REPORT_FAMILY = "boosted"

# Sentinel family name that selects each role's stored model with the highest F1 across all families.
BEST_FAMILY = "best"


def load_features_and_models(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    family: str = REPORT_FAMILY,
) -> tuple[DataFrame, RoleModels]:
    """Load the features and one model per role. Best-model selection also reads the features, so it stages them first."""
    if family == BEST_FAMILY:
        features, families = load_features_and_families(spark, data_dir, model_dir)
        features = stage_to_parquet(features)
        return features, select_best_models(features, families)
    features, models = run_concurrently(
        spark,
        [
            lambda: read_features(spark, data_dir),
            lambda: load_models(spark, model_dir or data_dir, family),
        ],
    )
    return features, models


def load_features_and_families(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> tuple[DataFrame, Mapping[str, RoleModels]]:
    features, families = run_concurrently(
        spark,
        [
            lambda: read_features(spark, data_dir),
            lambda: load_families(spark, model_dir or data_dir),
        ],
    )
    return features, families


def evaluate_families(
    features: DataFrame, families: Mapping[str, RoleModels]
) -> DataFrame:
    return evaluation.evaluate(
        scoring.predict_by_family(features, families, ["role", "win"]),
        ["role", "family"],
    )


def select_best_families(
    features: DataFrame, families: Mapping[str, RoleModels]
) -> DataFrame:
    return evaluation.select_best_family_per_role(evaluate_families(features, families))


def select_best_models(
    features: DataFrame, families: Mapping[str, RoleModels]
) -> RoleModels:
    best_families = collect_bounded(
        select_best_families(features, families).select("role", "family"),
        "roles with a model",
    )
    return {role: families[family][role] for role, family in best_families}


def win_probability(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write each row's win probability and predicted outcome, using its role's model from every family."""
    scored = scoring.predict_by_family(
        *load_features_and_families(spark, data_dir, model_dir),
        ["row_id", "role", "win"]
    )
    columns = ["row_id", "family", "role", "win", "probability", "prediction"]
    return ResultStore(spark, output_dir).write(
        "win_probability", scored.select(*columns)
    )


def score_new_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Score delivered player records, labelled or not, with caps fitted and best models selected on historical data.

    Deliveries are read from ``delivery_dir``, which defaults to ``data_dir``. Each record's ``status`` is 'scored',
    'missing_feature' or 'no_model'. Scored and unscored records are written to separate tables.
    """
    history = read_table(spark, data_dir, PLAYER_GAMES)
    store = ResultStore(spark, output_dir)
    caps = fit_caps(history)
    features = derive_features(history, read_table(spark, data_dir, GAME_EVENTS), caps)
    models = select_best_models(features, load_families(spark, model_dir or data_dir))

    chunks = deliveries.unpack_and_stage(
        delivered_files(spark, delivery_dir or data_dir), [PLAYER_GAMES, GAME_EVENTS]
    )
    loaded_chunks = deliveries.filter_loaded_chunks(
        chunks, report_deliveries(chunks, store)
    )
    records = deliveries.parse_records(
        loaded_chunks,
        PLAYER_GAMES,
        PLAYER_GAMES.required_in_file,
        ["folder", "position"],
    )
    dragon_counts = count_objectives(
        deliveries.parse_records(
            loaded_chunks, GAME_EVENTS, GAME_EVENTS.required_in_file
        )
    )

    family = string_at_index(
        (model.family for model in models.values()),
        index_of_string(models, col("role")),
    )
    skip_reason = when(~game_stats.all_not_null(FEATURES), "missing_feature").when(
        family.isNull(), "no_model"
    )
    status_columns = {
        "status": skip_reason.otherwise("scored"),
        "family": when(skip_reason.isNull(), family),
    }
    rows = with_derived_stats(with_objective_counts(records, dragon_counts), caps)
    rows = stage_to_parquet(
        rows.withColumns({"record_number": col("position") + 1, **status_columns})
    )

    columns = [
        "folder",
        "record_number",
        "game_id",
        "player_id",
        "player_name",
        "role",
        "win",
        "status",
        "family",
    ]
    scored = scoring.predict(rows.filter(col("status") == "scored"), models, columns)
    unscored = rows.filter(col("status") != "scored").select(*columns).drop("family")
    scored, unscored = store.write_all(
        {"scored_records": scored, "unscored_records": unscored}
    ).values()
    return scored.unionByName(unscored, allowMissingColumns=True)


def model_calibration(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Measure each stored model's calibration using the observed win rates in ten probability bins."""
    scored = scoring.predict_by_family(
        *load_features_and_families(spark, data_dir, model_dir), ["role", "win"]
    )
    return evaluation.calibration(scored, ["role", "family"])


def model_metrics(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute each stored model's accuracy and F1 on all rows of its role, with wins as the positive class."""
    metrics = evaluate_families(*load_features_and_families(spark, data_dir, model_dir))
    return metrics.select("role", "family", "num_rows", "accuracy", "f1")


def metrics_report(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Pivot ``model_metrics`` to one row per role, with columns for each of the four families."""
    return evaluation.pivot_family_metrics(
        evaluate_families(*load_features_and_families(spark, data_dir, model_dir))
    )


def best_model_per_role(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the stored model family with the highest F1 for each role."""
    return select_best_families(
        *load_features_and_families(spark, data_dir, model_dir)
    ).select("role", "family", "accuracy", "f1")


def confusion_matrix(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the confusion matrix for each role's best stored model."""
    return evaluation.unpivot_confusion_counts(
        select_best_families(*load_features_and_families(spark, data_dir, model_dir))
    )


def error_profile(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    family: str = REPORT_FAMILY,
) -> DataFrame:
    """Compare the mean feature values of misclassified and correctly classified rows for each role."""
    return evaluation.error_profile(
        _load_and_predict(
            spark, data_dir, model_dir, family, ["role", "win", *FEATURES]
        )
    )


def worst_errors(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    family: str = REPORT_FAMILY,
) -> DataFrame:
    """Return each role's ten most confident false positives and ten most confident false negatives."""
    detail_columns = ["row_id", "game_id", "player_name", "champion_name", "kda"]
    errors = evaluation.find_most_confident_errors(
        _load_and_predict(
            spark, data_dir, model_dir, family, ["role", "win", *detail_columns]
        )
    )
    return errors.select("role", "error_kind", "place", *detail_columns, "probability")


def metrics_by_league(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    family: str = REPORT_FAMILY,
) -> DataFrame:
    """Compute accuracy and F1 per league to check that the models perform consistently across leagues."""
    scored = _load_and_predict(spark, data_dir, model_dir, family, ["game_id", "win"])
    metrics = evaluation.evaluate_by_league(
        scored, read_table(spark, data_dir, GAME_METADATA)
    )
    return metrics.select("league_name", "num_rows", "accuracy", "f1")


def _load_and_predict(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    family: str,
    keep: Sequence[str],
) -> DataFrame:
    return scoring.predict(
        *load_features_and_models(spark, data_dir, model_dir, family), keep
    )


JOBS = (
    win_probability,
    score_new_deliveries,
    model_calibration,
    model_metrics,
    metrics_report,
    best_model_per_role,
    confusion_matrix,
    error_profile,
    worst_errors,
    metrics_by_league,
)
