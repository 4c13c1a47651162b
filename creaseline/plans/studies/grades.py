"""Model how averages change across grades, with a random intercept and slope per player."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.functions.cricket import GRADES
from creaseline.models.mixed import MixedFit, fit_mixed_model, compute_group_sums
from creaseline.operators.players import multi_grade_players
from creaseline.operators.relational import union_labelled
from creaseline.operators.summaries import histogram
from creaseline.runtime import map_concurrently, materialize, create_small_df
from creaseline.sources.warehouse import Warehouse

_GRADE_AVG_COLUMNS = {grade: f"avg_{grade}" for grade in GRADES}
_VARIANCE_COMPONENTS = ("intercept_var", "slope_var", "covariance", "residual_var")
_MODEL_SUMMARY_SCHEMA = {
    "category": "string",
    "n_rows": "bigint",
    "n_players": "bigint",
    **dict.fromkeys(
        ("intercept", "slope", "slope_std_err", *_VARIANCE_COMPONENTS), "double"
    ),
    "converged": "boolean",
}


@dataclass(frozen=True)
class _CategoryFit:
    """Model results for one leaderboard: a summary row and per-player slopes with outlier flags."""

    summary: dict
    players: DataFrame


def _extract_estimates(fit: MixedFit | None) -> dict:
    if fit is None:
        return {"converged": False}
    return {
        "intercept": fit.coef[0],
        "slope": fit.coef[1],
        "slope_std_err": fit.std_err[1],
        **{name: getattr(fit, name) for name in (*_VARIANCE_COMPONENTS, "converged")},
    }


def _fit_category(leaderboard: DataFrame) -> _CategoryFit:
    averages = (
        F.avg(F.when(F.col("grade") == grade, F.col("avg"))).alias(name)
        for grade, name in _GRADE_AVG_COLUMNS.items()
    )
    observations = multi_grade_players(leaderboard)
    players = materialize(
        compute_group_sums(observations, "player", "grade_num", "avg", *averages)
    )
    fit = fit_mixed_model(players, "grade_num", random_slope=True)
    slope = fit.random_effects()[1] if fit else F.lit(None).cast("double")
    n_players, n_rows, slope_stddev = players.agg(
        F.count("*"), F.sum("n"), F.stddev_samp(slope)
    ).first()
    is_outlier = F.lit(False) if slope_stddev is None else F.abs(slope) > slope_stddev
    return _CategoryFit(
        {"n_rows": n_rows or 0, "n_players": n_players, **_extract_estimates(fit)},
        players.select(
            "player",
            F.col("n").alias("n_rows"),
            *_GRADE_AVG_COLUMNS.values(),
            slope.alias("random_slope"),
            is_outlier.alias("flagged"),
        ),
    )


class GradeProgression:
    """Mixed-effects models of batting and bowling averages for players in multiple grades."""

    def __init__(self, batting_leaderboard: DataFrame, bowling_leaderboard: DataFrame):
        leaderboards = {"batting": batting_leaderboard, "bowling": bowling_leaderboard}
        self._spark = batting_leaderboard.sparkSession
        self._categories = dict(
            zip(leaderboards, map_concurrently(_fit_category, leaderboards.values()))
        )

    def models(self) -> DataFrame:
        """Return fixed effects and variance components per category; null if there is no fit."""
        rows = (
            {"category": name, **fit.summary} for name, fit in self._categories.items()
        )
        return create_small_df(self._spark, rows, _MODEL_SUMMARY_SCHEMA)

    def slope_flags(self) -> DataFrame:
        """Return player averages and random slopes, `flagged` beyond one standard deviation."""
        return union_labelled(
            "category", {name: fit.players for name, fit in self._categories.items()}
        )

    def slope_histogram(self) -> DataFrame:
        """Return a 20-bin histogram of the players' random slopes per category."""
        bins = histogram(self.slope_flags(), "random_slope", ["category"])
        return bins.withColumnRenamed("count", "n_players")

    def run(self, warehouse: Warehouse) -> DataFrame:
        """Write the slopes and their histogram, and return the summary from `models`."""
        warehouse.publish(
            slope_flags=self.slope_flags(), slope_histogram=self.slope_histogram()
        )
        return self.models()
