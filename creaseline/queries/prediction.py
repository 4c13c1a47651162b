"""Win prediction reports: train/test split, model evaluation and baseline metrics."""

from pyspark.sql import DataFrame, SparkSession

from creaseline.models import metrics, splits
from creaseline.models.selection import ForestSettings
from creaseline.operators.results import clean_scores
from creaseline.plans.win_prediction import WinPredictor, baseline_predictions
from creaseline.queries import matches
from creaseline.runtime import materialize
from creaseline.sources.tables import read_table, read_tables
from creaseline.sources.warehouse import Warehouse


def _build_predictor(
    spark: SparkSession, data_dir: str, **settings: float
) -> WinPredictor:
    return WinPredictor(
        matches.team_match_features(spark, data_dir), ForestSettings(**settings)
    )


def _read_feature_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_registry", missing_ok=True)


def _predict_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    scores, batting = read_tables(spark, data_dir, "scores", "batting_data")
    return baseline_predictions(clean_scores(scores), batting)


def holdout_split_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split and training weight per team and match, holding out the last round."""
    labels = matches.match_labels(spark, data_dir).drop("score_total")
    return splits.with_holdout(materialize(labels))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wins and losses per split and report whether class weights are needed."""
    return splits.class_balance(holdout_split_weights(spark, data_dir))


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 selected features as z-scores, using training set statistics."""
    return _build_predictor(spark, data_dir).standardized().drop("label", "weight")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of the runs-per-wicket baseline for each split."""
    predictions = splits.with_holdout(
        materialize(_predict_baseline(spark, data_dir)), "label"
    )
    return metrics.confusion_matrix(predictions, ["split"])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall, F1 and support for the runs-per-wicket baseline."""
    return metrics.classification_report(_predict_baseline(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full ROC curve and AUC for the runs-per-wicket baseline."""
    return metrics.roc_curve(_predict_baseline(spark, data_dir), "score")


def win_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardised coefficients of the regularised logistic win predictor."""
    return _build_predictor(spark, data_dir).logistic_model(Warehouse.scratch(spark))


def win_kernel_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the holdout round with a tuned RBF support vector classifier."""
    return _build_predictor(spark, data_dir).kernel_predictions()


def win_kernel_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kernel classifier CV accuracy by gamma and cost, and the best model's test score."""
    return _build_predictor(spark, data_dir).kernel_tuning()


def win_forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return random forest CV accuracy by depth, and the selected depth's test score."""
    return _build_predictor(spark, data_dir).forest_tuning()


def win_feature_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each base feature's random forest permutation importance and whether to keep it."""
    return _build_predictor(spark, data_dir).feature_pruning()


def win_feature_selection(
    spark: SparkSession, data_dir: str, target: float = ForestSettings.target_accuracy
) -> DataFrame:
    """Report each iteration of dropping and adding features to reach the target accuracy."""
    predictor = _build_predictor(spark, data_dir, target_accuracy=target)
    return predictor.feature_selection(Warehouse.scratch(spark))


def feature_importance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the random forest's features by impurity importance, with registry descriptions."""
    return _build_predictor(spark, data_dir).importance_report(
        _read_feature_registry(spark, data_dir)
    )


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the random forest, then score every team in every decided match."""
    return _build_predictor(spark, data_dir).save_and_score(Warehouse.scratch(spark))


def win_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run feature selection and compare three classifiers on the holdout round."""
    return _build_predictor(spark, data_dir).run(
        _read_feature_registry(spark, data_dir), Warehouse.scratch(spark)
    )
