"""Jobs that show how rows are split, sampled and encoded for the five role models.

The encoding jobs fit on the first two of three folds and hold out the last one.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from rolescout.cluster import run_concurrently
from rolescout.operators import encoding, sampling
from rolescout.operators.features import filter_roles
from rolescout.plans.features import read_complete_rows, read_features
from rolescout.schema import FEATURES, SEED


def outside_last_fold(rows: DataFrame) -> Column:
    return sampling.fold_number(rows) < sampling.NUM_FOLDS - 1


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Flag exactly 20% of each role's rows (rounded up) as the test set, stratified by ``win``."""
    df = _read_role_rows(spark, data_dir)
    return df.select(
        "row_id", "role", "win", sampling.held_out_flag(df, seed=seed).alias("is_test")
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each role's rows to three folds in ``row_id`` order, stratified by ``win``."""
    df = _read_role_rows(spark, data_dir)
    return df.select("row_id", "role", "win", sampling.fold_number(df).alias("fold"))


def sample_per_role(
    spark: SparkSession,
    data_dir: str,
    size: int = sampling.SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Return a reproducible sample per role, flagging the first 50 draws as background data for model explanations."""
    sample_df = sampling.sample_per_role(
        _read_role_rows(spark, data_dir).select("role", "row_id"), size, seed
    )
    return sample_df.select(
        "role",
        "draw",
        "row_id",
        (col("draw") <= sampling.BACKGROUND_SIZE).alias("is_background"),
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each row's features using the means and standard deviations of its role's training set."""
    scaled_df, _ = _read_standardized_rows(spark, data_dir)
    return scaled_df.select("row_id", "role", "is_train", *FEATURES)


def one_hot_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each row's champion. Champions absent from the role's training set get no indicator."""
    df = _read_role_rows(spark, data_dir)
    df = df.select(
        "row_id", "role", outside_last_fold(df).alias("is_train"), "champion_name"
    )
    return encoding.one_hot_encode(
        df, encoding.fit_champion_categories(df.filter("is_train"))
    )


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model inputs in long format: one row per scaled feature, plus one for the champion if seen in training."""
    scaled_df, is_train = _read_standardized_rows(spark, data_dir)
    encoded_df = encoding.one_hot_encode(
        scaled_df,
        encoding.fit_champion_categories(
            _read_role_rows(spark, data_dir).filter(is_train)
        ),
    )
    slots_df = encoding.unpivot_feature_slots(
        encoded_df, ["row_id", "role", "is_train"]
    )
    return slots_df.select(
        "row_id", "slot", "role", "is_train", "feature", "slot_value"
    )


def _read_role_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_roles(read_complete_rows(spark, data_dir))


def _read_standardized_rows(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Column]:
    features_df, is_train = run_concurrently(
        spark,
        [
            lambda: read_features(spark, data_dir),
            lambda: outside_last_fold(_read_role_rows(spark, data_dir)),
        ],
    )
    df = filter_roles(features_df).withColumn("is_train", is_train)
    return (
        encoding.standardize(df, encoding.fit_feature_scaling(df.filter("is_train"))),
        is_train,
    )


JOBS = (
    stratified_split,
    stratified_folds,
    sample_per_role,
    standardize_features,
    one_hot_champions,
    encode_features,
)
