"""Deterministically partitioned training data and k-fold cross-validation."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from statistics import fmean, pstdev

from pyspark.ml import Estimator, Pipeline, PipelineModel, PredictionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.basic import flag, alias_columns
from creaseline.models.splits import NUM_FOLDS, shuffle_key, with_stratified_splits
from creaseline.operators.relational import union_all
from creaseline.runtime import SEED, map_concurrently, materialize
from creaseline.schemas import MissingColumnsError

DECISION_THRESHOLD = 0.5

# MLlib shuffles statistics once per partition and tree node, so prefer a few large partitions.
# The first few may be small so that smaller inputs are still processed in parallel.
_SMALL_PARTITIONS = 4
_SMALL_PARTITION_ROWS = 8_000
_ROWS_PER_PARTITION = 100_000

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def binary_label(col_name: str) -> Column:
    """Alias the column as `label`, with metadata declaring two classes even if only one occurs."""
    return F.col(col_name).alias("label", metadata=_BINARY_LABEL_METADATA)


def repartition_deterministically(
    df: DataFrame, order_cols: Sequence[str], n_rows: int, compact: bool = False
) -> DataFrame:
    """Materialize the DataFrame with partitioning and row order determined only by its values.

    This makes seeded fits reproducible regardless of input order or executor loss. `compact` skips
    the extra partitions for small inputs, which suits running many fits concurrently.
    """
    n_small_partitions = (
        0
        if compact
        else min(_SMALL_PARTITIONS, math.ceil(n_rows / _SMALL_PARTITION_ROWS))
    )
    n_partitions = max(2, n_small_partitions, math.ceil(n_rows / _ROWS_PER_PARTITION))
    return materialize(
        df.repartition(n_partitions, *order_cols).sortWithinPartitions(*order_cols)
    )


def build_assembler(features: Sequence[str]) -> VectorAssembler:
    """Build the stage that assembles the feature vector and records the feature order."""
    return VectorAssembler(inputCols=list(features), outputCol="features")


def fit_pipeline(
    estimator: Estimator, features: Sequence[str], train_df: DataFrame
) -> PipelineModel:
    """Fit a classifier pipeline on the given feature columns."""
    return Pipeline(stages=[build_assembler(features), estimator]).fit(train_df)


def merge_forests(models: Sequence[PipelineModel]) -> PipelineModel:
    """Merge forests with the same features into one model with a votes column per forest."""
    forests = [model.stages[-1].copy() for model in models]
    for index, forest in enumerate(forests):
        forest.setRawPredictionCol(f"votes_{index}").setProbabilityCol(
            ""
        ).setPredictionCol("")
    return PipelineModel([models[0].stages[0], *forests])


def get_classifiers(model: PipelineModel) -> list[PredictionModel]:
    """Return the pipeline's single fitted classifier, or the sub-forests of a merged forest."""
    return [stage for stage in model.stages if isinstance(stage, PredictionModel)]


def get_model_features(model: PipelineModel) -> list[str]:
    """Return a fitted pipeline's input columns in feature vector order."""
    return model.stages[0].getInputCols()


def with_predicted_label(scored_df: DataFrame) -> DataFrame:
    """Add `predicted`, which is 1 where the win `probability` exceeds `DECISION_THRESHOLD`."""
    return scored_df.withColumn(
        "predicted", flag(F.col("probability") > DECISION_THRESHOLD)
    )


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the win `probability` and `predicted`. Raise if a feature column is missing."""
    if missing := [
        name for name in get_model_features(model) if name not in df.columns
    ]:
        raise MissingColumnsError("The table to score", missing)
    probability = _win_probability(model).alias("probability")
    return with_predicted_label(model.transform(df).select(*df.columns, probability))


def _win_probability(model: PipelineModel) -> Column:
    if len(classifiers := get_classifiers(model)) == 1:
        return vector_to_array("probability")[1]
    votes = sum(
        vector_to_array(forest.getRawPredictionCol())[1] for forest in classifiers
    )
    return votes / sum(forest.getNumTrees for forest in classifiers)


@dataclass(frozen=True)
class TrainingSet:
    """Materialized rows with features, `label`, `weight`, stratified `fold` and `example` ID."""

    rows: DataFrame
    features: tuple[str, ...]
    n_rows: int
    n_wins: int
    n_folds: int
    seed: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label_col: str,
        key_cols: Sequence[str],
        folds: int | None = NUM_FOLDS,
        seed: int = SEED,
    ) -> "TrainingSet":
        """Build a training set from `df`, using its `weight` column if present.

        The input is scanned more than once, so it should be cheap to recompute. With `folds=None`,
        the number of folds is the minority class size, clamped to between 2 and 5.
        """
        n_rows, n_wins = df.agg(F.count("*"), F.count_if(F.col(label_col) == 1)).first()
        n_folds = folds or max(2, min(NUM_FOLDS, n_wins, n_rows - n_wins))
        weight = F.col("weight") if "weight" in df.columns else F.lit(1.0)
        examples_df = with_stratified_splits(
            df, label_col, key_cols, n_folds, seed
        ).select(
            *(F.col(name).cast("double") for name in features),
            binary_label(label_col),
            "fold",
            *alias_columns(
                weight=weight,
                example=F.struct(shuffle_key(key_cols, seed).alias("lot"), *key_cols),
            ),
        )
        materialized_df = repartition_deterministically(
            examples_df, ["example"], n_rows
        )
        return cls(materialized_df, tuple(features), n_rows, n_wins, n_folds, seed)

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.n_wins < self.n_rows

    def using(self, features: Sequence[str]) -> "TrainingSet":
        """Return a copy with the same rows and folds that uses a subset of the features."""
        return replace(self, features=tuple(features))

    def out_of_fold(
        self, score_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        """Run `score_fn(train_df, validation_df)` per fold concurrently and union the results."""
        fold = F.col("fold")
        non_empty_folds = sorted(
            row.fold for row in self.rows.select(fold).distinct().collect()
        )

        def score_fold(fold_id: int) -> DataFrame:
            # With only one fold there is no other data, so train on the validation fold itself.
            train_df = (
                self.rows.filter(fold != fold_id)
                if len(non_empty_folds) > 1
                else self.rows
            )
            return score_fn(train_df, self.rows.filter(fold == fold_id))

        return union_all(map_concurrently(score_fold, non_empty_folds))


@dataclass(frozen=True)
class TrialResult:
    """Mean and population standard deviation of one setting's accuracy across folds."""

    setting: float
    accuracy: float
    deviation: float


def evaluate_settings(
    predictions_df: DataFrame, settings: Sequence[float]
) -> list[TrialResult]:
    """Summarize out-of-fold predictions into one result per `setting`, in the given order."""
    is_correct = flag(F.col("predicted") == F.col("label"))
    fold_metrics = (
        predictions_df.groupBy("setting", "fold")
        .agg(F.avg(is_correct).alias("accuracy"))
        .collect()
    )
    accuracies = {
        s: [row.accuracy for row in fold_metrics if row.setting == s] for s in settings
    }
    return [
        TrialResult(s, fmean(values), pstdev(values))
        for s, values in accuracies.items()
    ]


def select_best_trial(trials: Sequence[TrialResult]) -> TrialResult:
    """Return the trial with the highest accuracy, choosing the first in a tie."""
    return max(trials, key=lambda trial: trial.accuracy)
