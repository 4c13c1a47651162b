"""Queries for the ten studies and their chart data."""

from pyspark.sql import DataFrame, SparkSession

from creaseline.plans.studies import (
    consistency,
    dismissals,
    innings_models,
    phases,
    similarity,
    spells,
    win_probability,
)
from creaseline.plans.studies.grades import GradeProgression
from creaseline.queries import cards, play
from creaseline.schemas import LEADERBOARDS
from creaseline.sources.tables import read_tables
from creaseline.sources.warehouse import Warehouse


def _read_scorecards(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "batting_data", "bowling_data")


def _build_grade_progression(spark: SparkSession, data_dir: str) -> GradeProgression:
    return GradeProgression(*read_tables(spark, data_dir, *LEADERBOARDS.values()))


def study_win_probability(
    spark: SparkSession, data_dir: str, out: Warehouse | None = None
) -> DataFrame:
    """Estimate the batting team's win probability after each over of every second innings."""
    overs = play.inplay_features(spark, data_dir)
    return win_probability.run(overs, out or Warehouse.scratch(spark))


def win_probability_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-play model's ROC AUC per fold, with overs shuffled or grouped by match."""
    return win_probability.cross_validate(play.inplay_features(spark, data_dir))


def sample_chase_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the win probability curve of every chase, flagging three sample matchups."""
    return win_probability.chase_curves(play.inplay_features(spark, data_dir))


def inplay_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the six match state features by importance in the in-play model."""
    return win_probability.feature_importance(play.inplay_features(spark, data_dir))


def study_phase_economy(
    spark: SparkSession, data_dir: str, out: Warehouse | None = None
) -> DataFrame:
    """Fit a logistic regression of wins on phase scoring rates, with inferential statistics."""
    return phases.run(
        play.phase_economy(spark, data_dir), out or Warehouse.scratch(spark)
    )


def phase_subset_aic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all seven subsets of phase scoring rates as win predictors by AIC."""
    return phases.rank_phase_subsets(play.phase_economy(spark, data_dir))


def stratified_split_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each innings to an 80/20 train/test split and a fold, both stratified by outcome."""
    assignments = innings_models.split_and_folds(
        cards.team_innings_features(spark, data_dir)
    )
    return assignments.select("row_id", "win", "split", "fold")


def study_logistic_predictor(
    spark: SparkSession, data_dir: str, out: Warehouse | None = None
) -> DataFrame:
    """Predict win probability per innings from top-three runs and team bowling discipline."""
    innings = cards.team_innings_features(spark, data_dir)
    return innings_models.run_logistic(innings, out or Warehouse.scratch(spark))


def logistic_predictor_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic model's log-odds change per standard deviation of each team feature."""
    return innings_models.scaled_coefficients(
        cards.team_innings_features(spark, data_dir)
    )


def study_forest_importance(
    spark: SparkSession, data_dir: str, out: Warehouse | None = None
) -> DataFrame:
    """Rank four team features by permutation importance in a random forest."""
    innings = cards.team_innings_features(spark, data_dir)
    return innings_models.run_forest(innings, out or Warehouse.scratch(spark))


def forest_first_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule and win rate for each node of the random forest's first tree."""
    return innings_models.first_tree_rules(cards.team_innings_features(spark, data_dir))


def tree_depth_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tactical decision tree's cross-validated accuracy at each depth."""
    return innings_models.depth_tuning(cards.team_innings_features(spark, data_dir))


def study_tactical_rules(
    spark: SparkSession, data_dir: str, out: Warehouse | None = None
) -> DataFrame:
    """Extract readable win rules from a tuned decision tree and flag the top three."""
    innings = cards.team_innings_features(spark, data_dir)
    return innings_models.run_rules(innings, out or Warehouse.scratch(spark))


def study_spell_degradation(
    spark: SparkSession, data_dir: str, out: Warehouse | None = None
) -> DataFrame:
    """Fit linear, quadratic and mixed-effects models of economy rate against spell length."""
    return spells.run(
        cards.spell_features(spark, data_dir), out or Warehouse.scratch(spark)
    )


def spell_fitted_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted linear and quadratic curves of economy rate against spell length."""
    return spells.fitted_curves(cards.spell_features(spark, data_dir))


def bowler_random_intercepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each bowler's baseline economy rate, controlling for spell length."""
    return spells.bowler_effects(cards.spell_features(spark, data_dir))


def busiest_bowlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 20 bowlers with the most spells by ascending baseline economy rate."""
    return spells.busiest_bowlers(bowler_random_intercepts(spark, data_dir))


def study_dismissal_regression(
    spark: SparkSession, data_dir: str, out: Warehouse | None = None
) -> DataFrame:
    """Regress innings totals on the proportions of three dismissal types."""
    return dismissals.run(
        cards.dismissal_mix(spark, data_dir), out or Warehouse.scratch(spark)
    )


def dismissal_residual_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fitted values, residuals and normal quantiles for the dismissal regression."""
    return dismissals.residual_qq(cards.dismissal_mix(spark, data_dir))


def dismissal_density_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kernel density estimates of innings totals and dismissal proportions per grade."""
    return dismissals.densities_by_grade(cards.dismissal_mix(spark, data_dir))


def study_player_similarity(
    spark: SparkSession,
    data_dir: str,
    out: Warehouse | None = None,
    player: str = "Tal",
) -> DataFrame:
    """Find the five nearest profiles to the first batter and first bowler matching `player`."""
    return similarity.run(
        *_read_scorecards(spark, data_dir), out or Warehouse.scratch(spark), player
    )


def nearest_players_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five similar players for every batter and bowler profile."""
    return similarity.Profiles(*_read_scorecards(spark, data_dir)).nearest()


def profile_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project batter and bowler profiles onto their first two principal components."""
    return similarity.Profiles(*_read_scorecards(spark, data_dir)).projection()


def study_grade_progression(
    spark: SparkSession, data_dir: str, out: Warehouse | None = None
) -> DataFrame:
    """Model averages across grades with a random intercept and slope per player."""
    return _build_grade_progression(spark, data_dir).run(
        out or Warehouse.scratch(spark)
    )


def grade_slope_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player averages by grade, flagging players whose slope is an outlier."""
    return _build_grade_progression(spark, data_dir).slope_flags()


def grade_slope_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of players' random slopes across grades."""
    return _build_grade_progression(spark, data_dir).slope_histogram()


def study_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the spread of the top three scores predicts wins, controlling for their mean."""
    return consistency.run(cards.top_scorer_consistency(spark, data_dir))
