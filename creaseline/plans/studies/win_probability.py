"""Predict the batting side's win probability after each over with gradient-boosted trees.

Tree splits depend only on each feature's bin, so overs are aggregated into states (distinct bin
combinations) and the model is trained on those states, weighted by frequency. This yields the
same trees as training on every over, from a table whose size is bounded by the bin combinations.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.basic import all_not_null, alias_columns
from creaseline.models.binning import (
    STATE_COL,
    fit_quantile_bucketizer,
    decode_state,
    encode_state,
)
from creaseline.models.importance import gain_importance
from creaseline.models.metrics import RANDOM_BASELINE, roc_auc
from creaseline.models.splits import NUM_FOLDS, group_fold, with_stratified_splits
from creaseline.models.training import (
    binary_label,
    fit_pipeline,
    repartition_deterministically,
    predict,
)
from creaseline.operators.inplay import CHASING_INNINGS, INPLAY_FEATURES, sample_chases
from creaseline.operators.ordered import with_running_sums
from creaseline.operators.relational import union_all
from creaseline.runtime import (
    SEED,
    run_concurrently,
    map_concurrently,
    create_small_df,
    stage,
)
from creaseline.schemas import MATCH_KEY
from creaseline.sources.warehouse import Warehouse

# Stratified folds leak a match's overs across train and test. Grouping by match avoids leakage.
CV_SCHEMES = ("stratified", "by_match")
NUM_SAMPLE_MATCHUPS = 3

_BIN_COLUMNS = [f"{name}_bin" for name in INPLAY_FEATURES]
_CURVE_COLUMNS = ("row_id", *MATCH_KEY, "current_batting", "over_num", "win")
_MAX_BROADCAST_STATES = 4_000_000
_FOLD_SIZES_SCHEMA = {
    "scheme": "string",
    "fold": "int",
    **dict.fromkeys(("n_rows", "n_wins", "n_matches"), "bigint"),
}


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for the gradient-boosted trees."""

    trees: int = 100
    depth: int = 6
    step: float = 0.3
    bins: int = 32

    def binning(self, overs: DataFrame) -> Bucketizer:
        """Fit the bucketizer that maps an over's features to the bins defining its state."""
        return fit_quantile_bucketizer(overs, INPLAY_FEATURES, self.bins)

    def fit(self, states: DataFrame, weight: Column) -> PipelineModel | None:
        """Fit a model on the states with positive weight, or return `None` if there are none."""
        weighted = states.withColumn("weight", weight).filter("weight > 0")
        if weighted.isEmpty():
            return None
        estimator = GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.step,
            maxBins=self.bins,
            weightCol="weight",
            seed=SEED,
        )
        return fit_pipeline(estimator, _BIN_COLUMNS, weighted)


def _predict_or_baseline(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    return (
        predict(model, rows)
        if model
        else rows.withColumn("probability", F.lit(RANDOM_BASELINE))
    )


def _score_by_state(
    model: PipelineModel | None, states: DataFrame, overs: DataFrame
) -> DataFrame:
    """Score each distinct `state` once and join its `probability` back to the overs."""
    predictions = stage(
        _predict_or_baseline(
            model, states.select(STATE_COL, *_BIN_COLUMNS).distinct()
        ).drop(*_BIN_COLUMNS)
    )
    can_broadcast = predictions.count() <= _MAX_BROADCAST_STATES
    return overs.join(
        F.broadcast(predictions) if can_broadcast else predictions, STATE_COL
    ).drop("predicted")


def _stage_for_curves(inplay: DataFrame) -> DataFrame:
    return stage(
        inplay.select(*dict.fromkeys([*_CURVE_COLUMNS, "innings", *INPLAY_FEATURES]))
    )


def _prepend_binning_stage(
    bucketizer: Bucketizer, model: PipelineModel | None
) -> PipelineModel | None:
    return model and PipelineModel([bucketizer, *model.stages])


def _assign_stratified_folds(
    overs: DataFrame, bucketizer: Bucketizer, *passthrough_cols: str
) -> DataFrame:
    """Return each over's state, outcome and `stratified` fold, pruning features before the sort."""
    encoded = encode_state(overs, bucketizer).select(
        "row_id", *passthrough_cols, STATE_COL, "win"
    )
    fold_assignments = with_stratified_splits(encoded, "win", ["row_id"])
    return fold_assignments.select(
        *passthrough_cols, STATE_COL, "win", F.col("fold").alias("stratified")
    )


def _list_scheme_folds(schemes: Sequence[str]) -> list[tuple[str, int]]:
    return [(scheme, fold) for scheme in schemes for fold in range(1, NUM_FOLDS + 1)]


def aggregate_match_states(
    encoded_overs: DataFrame, bucketizer: Bucketizer, schemes: Sequence[str] = ()
) -> DataFrame:
    """Count overs per distinct state and outcome, in total (`n`) and per fold."""
    fold_counts = (
        F.count_if(F.col(s) == fold).alias(f"{s}_{fold}")
        for s, fold in _list_scheme_folds(schemes)
    )
    state_counts = stage(
        encoded_overs.groupBy(STATE_COL, "win").agg(
            F.count("*").alias("n"), *fold_counts
        )
    )
    states = decode_state(state_counts, bucketizer).select("*", binary_label("win"))
    return repartition_deterministically(
        states, [*_BIN_COLUMNS, "win"], state_counts.count()
    )


def _compute_fold_sizes(fold_assignments: DataFrame, states: DataFrame) -> DataFrame:
    """Count each fold's rows and wins from the states, and its matches from per-match bitmasks."""
    folds = _list_scheme_folds(CV_SCHEMES)
    counts = [F.col(f"{scheme}_{fold}") for scheme, fold in folds]
    n_rows = states.agg(*map(F.sum, counts)).first()
    n_wins = states.filter("win = 1").agg(*map(F.sum, counts)).first()
    fold_bitmasks = (
        fold_assignments.filter(all_not_null(MATCH_KEY))
        .groupBy(*MATCH_KEY)
        .agg(F.expr("bit_or(shiftleft(1, stratified))").alias("stratified"))
        .withColumn(
            "by_match", F.call_function("shiftleft", F.lit(1), group_fold(MATCH_KEY))
        )
    )
    n_matches = fold_bitmasks.agg(
        *(F.sum(F.getbit(s, F.lit(fold))) for s, fold in folds)
    ).first()
    sizes = zip(folds, n_rows, n_wins, n_matches)
    rows = (
        dict(zip(_FOLD_SIZES_SCHEMA, (*fold, *(n or 0 for n in size))))
        for fold, *size in sizes
    )
    return create_small_df(fold_assignments.sparkSession, rows, _FOLD_SIZES_SCHEMA)


def _compute_fold_aucs(
    states: DataFrame, schemes: Sequence[str], params: BoostingParams
) -> DataFrame:
    """Compute ROC AUC on each non-empty fold, training on the scheme's remaining folds."""

    def score_fold(held_out: tuple[str, int]) -> DataFrame:
        scheme, fold = held_out
        fold_weight = F.col(f"{scheme}_{fold}")
        scored = _predict_or_baseline(
            params.fit(states, F.col("n") - fold_weight), states.filter(fold_weight > 0)
        )
        fold_cols = alias_columns(
            scheme=F.lit(scheme), fold=F.lit(fold), times=fold_weight
        )
        return scored.select(*fold_cols, "label", "probability")

    scored = union_all(map_concurrently(score_fold, _list_scheme_folds(schemes)))
    return roc_auc(scored, "probability", ["scheme", "fold"], times="times")


def cross_validate(
    inplay: DataFrame, params: BoostingParams | None = None
) -> DataFrame:
    """Return each fold's size and ROC AUC for stratified and match-grouped cross-validation."""
    params = params or BoostingParams()
    overs = stage(inplay.select("row_id", *MATCH_KEY, *INPLAY_FEATURES, "win"))
    bucketizer = params.binning(overs)
    fold_assignments = stage(_assign_stratified_folds(overs, bucketizer, *MATCH_KEY))
    states = aggregate_match_states(
        fold_assignments.withColumn("by_match", group_fold(MATCH_KEY)),
        bucketizer,
        CV_SCHEMES,
    )
    fold_sizes, fold_aucs = run_concurrently(
        lambda: _compute_fold_sizes(fold_assignments, states),
        lambda: _compute_fold_aucs(states, CV_SCHEMES, params),
    )
    return fold_sizes.join(fold_aucs, ["scheme", "fold"], "left").fillna(
        {"auc": RANDOM_BASELINE}
    )


def _fit_on_all_overs(
    inplay: DataFrame, params: BoostingParams | None
) -> tuple[Bucketizer, DataFrame, PipelineModel | None]:
    """Train on all overs and return the bucketizer, aggregated states and fitted model."""
    params = params or BoostingParams()
    bucketizer = params.binning(inplay)
    states = aggregate_match_states(encode_state(inplay, bucketizer), bucketizer)
    return bucketizer, states, params.fit(states, F.col("n"))


def feature_importance(
    inplay: DataFrame, params: BoostingParams | None = None
) -> DataFrame:
    """Rank the match-state features by mean split gain in a model trained on all overs."""
    overs = stage(inplay.select(*INPLAY_FEATURES, "win"))
    bucketizer, _, model = _fit_on_all_overs(overs, params)
    ranked = gain_importance(
        inplay.sparkSession, _prepend_binning_stage(bucketizer, model)
    )
    n_rows = F.lit(overs.count()).cast("bigint").alias("n_rows")
    return ranked.select("feature", n_rows, "n_splits", "importance", "rank")


def chase_curves(inplay: DataFrame, params: BoostingParams | None = None) -> DataFrame:
    """Return each chase's `win_probability` by `point`.

    The first three matchups in sort order are flagged with `is_sample`.
    """
    overs = _stage_for_curves(inplay)
    bucketizer, states, model = _fit_on_all_overs(overs, params)
    chases = encode_state(overs.filter(F.col("innings") == CHASING_INNINGS), bucketizer)
    sample_matchups = (
        chases.select("matchup").distinct().orderBy("matchup").take(NUM_SAMPLE_MATCHUPS)
    )
    points = with_running_sums(
        chases, MATCH_KEY, ["over_num", "row_id"], point=F.lit(1)
    )
    return _score_by_state(model, states, points).select(
        *(
            "row_id",
            *MATCH_KEY,
            "current_batting",
            F.col("point").cast("int"),
            "over_num",
            "win",
        ),
        F.col("matchup")
        .isin([row.matchup for row in sample_matchups])
        .alias("is_sample"),
        F.col("probability").alias("win_probability"),
    )


def run(
    inplay: DataFrame, warehouse: Warehouse, params: BoostingParams | None = None
) -> DataFrame:
    """Train on all overs and return the `win_probability` after each over of every chase."""
    params, overs, schemes = (
        params or BoostingParams(),
        _stage_for_curves(inplay),
        ["stratified"],
    )
    bucketizer = params.binning(overs)
    states = aggregate_match_states(
        _assign_stratified_folds(overs, bucketizer), bucketizer, schemes
    )
    model, fold_aucs = run_concurrently(
        lambda: params.fit(states, F.col("n")),
        lambda: _compute_fold_aucs(states, schemes, params),
    )
    full_pipeline = _prepend_binning_stage(bucketizer, model)
    win_probability = F.col("probability").alias("win_probability")
    warehouse.publish(
        cross_validation=fold_aucs.agg(
            *alias_columns(auc_mean=F.avg("auc"), auc_std=F.stddev_pop("auc"))
        ),
        feature_importance=gain_importance(warehouse.spark, full_pipeline),
        sample_chases=_predict_or_baseline(full_pipeline, sample_chases(overs)).select(
            *_CURVE_COLUMNS, win_probability
        ),
    )
    chases = encode_state(overs.filter(F.col("innings") == CHASING_INNINGS), bucketizer)
    return _score_by_state(model, states, chases).select(
        *_CURVE_COLUMNS, win_probability
    )
