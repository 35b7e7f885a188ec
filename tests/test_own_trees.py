"""Test that decision trees with different max depths reuse a single fit."""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql.functions import col, lit

from rolescout.functions.metrics import confusion_counts
from rolescout.training.dataset import Cohort, TrainingSet
from rolescout.training.learner import FitSpec
from rolescout.training.own_families import OwnClassifier
from rolescout.training.trials import evaluate_trials
from tests.test_learners import TOP_COHORT, make_synthetic_role_rows


def test_fits_only_deepest_tree_and_matches_separate_fits(spark, monkeypatch):
    specs = [
        FitSpec(
            TOP_COHORT,
            OwnClassifier("tree", DecisionTreeClassifier(maxDepth=depth, seed=1)),
        )
        for depth in (1, 4, 7)
    ]
    fitted_depths = []
    original_fit = OwnClassifier.fit

    def fit_and_record_depth(learner, *args):
        fitted_depths.append(learner.estimator.getMaxDepth())
        return original_fit(learner, *args)

    with TrainingSet(
        make_synthetic_role_rows(spark, 3000, 5),
        {"train": col("row_id") < 2000},
        {"all": lit(True)},
    ) as data:
        prediction_dfs = [
            model.predict(data.rows(Cohort("Top", "all")), ["win"])
            for model in OwnClassifier.train(data, specs)
        ]
        expected = [
            df.agg(*confusion_counts()).first().asDict() for df in prediction_dfs
        ]
        monkeypatch.setattr(OwnClassifier, "fit", fit_and_record_depth)
        actual = evaluate_trials(data, dict.fromkeys(specs, ["all"]))
    assert fitted_depths == [7]
    assert [actual[spec, "all"]._asdict() for spec in specs] == expected
    assert len(set(actual.values())) == 3
