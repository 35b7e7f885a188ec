"""Test the corpus jobs on the sample tables against reference SQL and held-out labels."""

import zlib

import pandas as pd
import pytest

from rolescout.llm import queries, queries_sql
from tests.support import assert_same_rows, run_sql


def join_with_table(result_df, data_dir: str, table_name: str) -> pd.DataFrame:
    return result_df.toPandas().merge(
        pd.read_parquet(f"{data_dir}/{table_name}.parquet"), on="doc_id", validate="1:1"
    )


def assign_folds(df: pd.DataFrame, num_folds: int) -> pd.Series:
    return df["doc_id"].map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.ngram_jaccard_join, queries_sql.NGRAM_JACCARD_CLASSES),
    ],
    ids=["contamination", "jaccard"],
)
def test_job_matches_reference_sql(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), run_sql(small_dir, sql))


def test_language_id_held_out_accuracy(spark, small_dir):
    df = join_with_table(queries.language_id(spark, small_dir), small_dir, "documents")
    assert (df["held_out"] == (assign_folds(df, 3) == 1)).all()
    assert (df["lang"] == df["lang_pred"])[df["held_out"]].mean() > 0.95


def test_toxicity_held_out_f1_score(spark, small_dir):
    df = join_with_table(queries.toxicity_scores(spark, small_dir), small_dir, "labels")
    assert (df["held_out"] == (assign_folds(df, 5) == 0)).all()
    assert (df["predicted"] == (df["score"] >= 0.5)).all()
    toxic, predicted = df.query("held_out")[["toxic", "predicted"]].to_numpy().T
    assert 2 * (toxic * predicted).sum() / (toxic + predicted).sum() > 0.7


def test_license_labels_extend_base_labels(spark, small_dir):
    df = join_with_table(queries.license_scan(spark, small_dir), small_dir, "documents")
    assert (
        df["base_labels"].str.contains("mit") == df["text"].str.contains("MIT License")
    ).all()
    assert (
        df["labels"].str.contains("all-rights")
        == df["text"].str.contains("All rights reserved")
    ).all()
    assert ((df["labels"] != "") == (df["score"] > 0)).all()
    assert (df["first_word"].isna() == (df["n_base"] == 0)).all()


def test_source_mix_meets_per_source_targets(spark, small_dir):
    df = join_with_table(queries.source_mix(spark, small_dir), small_dir, "documents")
    by_source = df.groupby("source")
    assert (by_source["taken"].sum() - by_source["target"].first()).abs().max() <= 0.5
    assert by_source["target"].first().sum() == pytest.approx(1.5 * df["size"].sum())
    assert (df["taken"] <= 2 * df["size"]).all()
