"""Test whether evenly distributed top scores win more often than a single high score.

Inputs are `top_scorer_consistency` rows.
"""

from pyspark.sql import DataFrame

from creaseline.functions.distributions import chi_square_p_value
from creaseline.models.regression import fit_logits
from creaseline.models.scaling import standardize
from creaseline.runtime import materialize, create_small_df

_PREDICTORS = ["top3_mean", "top3_std"]
_TEST_RESULT_SCHEMA = {
    "n_rows": "bigint",
    **dict.fromkeys(("mean_coef_reduced", "mean_coef_full", "std_coef_full"), "double"),
    **dict.fromkeys(("aic_reduced", "aic_full", "lr_statistic", "p_value"), "double"),
}


def run(innings: DataFrame) -> DataFrame:
    """Run a likelihood-ratio test for adding `top3_std` to a model with only `top3_mean`."""
    scaled = standardize(materialize(innings.select(*_PREDICTORS, "win")), _PREDICTORS)
    n_rows, (reduced, full) = fit_logits(scaled, "win", [_PREDICTORS[:1], _PREDICTORS])
    row = {"n_rows": n_rows}
    if reduced and full:
        statistic = max(2 * (full.log_likelihood - reduced.log_likelihood), 0.0)
        row.update(
            mean_coef_reduced=reduced.coef[1],
            mean_coef_full=full.coef[1],
            std_coef_full=full.coef[2],
            aic_reduced=reduced.aic,
            aic_full=full.aic,
            lr_statistic=statistic,
            p_value=chi_square_p_value(statistic),
        )
    return create_small_df(innings.sparkSession, [row], _TEST_RESULT_SCHEMA)
