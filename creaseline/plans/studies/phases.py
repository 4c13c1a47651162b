"""Compare per-phase scoring rates as predictors of a win. Inputs are `phase_economy` rows."""

from itertools import combinations

from pyspark.sql import DataFrame

from creaseline.functions.cricket import PHASES
from creaseline.models.regression import LogitFit, fit_logits, build_coefficient_rows
from creaseline.operators.inplay import PHASE_RATES, unpivot_phase_economy
from creaseline.operators.summaries import box_stats
from creaseline.runtime import run_concurrently, create_small_df
from creaseline.sources.warehouse import Warehouse

_PHASE_SUBSETS = [subset for size in (1, 2, 3) for subset in combinations(PHASES, size)]
_RANKING_SCHEMA = {
    "model": "string",
    "n_predictors": "int",
    "log_likelihood": "double",
    "aic": "double",
    "rank": "int",
}
_TERMS_SCHEMA = {
    "term": "string",
    **dict.fromkeys(("coef", "std_err", "statistic", "p_value"), "double"),
    "n_rows": "bigint",
    **dict.fromkeys(("log_likelihood", "aic"), "double"),
}

SubsetFits = dict[tuple[str, ...], LogitFit | None]


def _fit_subsets(rates: DataFrame) -> tuple[int, SubsetFits]:
    predictors = [[PHASE_RATES[phase] for phase in subset] for subset in _PHASE_SUBSETS]
    n_rows, fits = fit_logits(rates, "win", predictors)
    return n_rows, dict(zip(_PHASE_SUBSETS, fits))


def _build_ranking_rows(fits: SubsetFits) -> list[dict]:
    rows = {
        subset: {"model": ", ".join(subset), "n_predictors": len(subset)}
        for subset in fits
    }
    sorted_by_aic = sorted(
        (fit.aic, rows[subset]["model"], subset) for subset, fit in fits.items() if fit
    )
    for rank, (aic, _, subset) in enumerate(sorted_by_aic, 1):
        rows[subset].update(
            log_likelihood=fits[subset].log_likelihood, aic=aic, rank=rank
        )
    return list(rows.values())


def rank_phase_subsets(rates: DataFrame) -> DataFrame:
    """Fit a win model for each of the seven phase combinations and rank the models by AIC."""
    return create_small_df(
        rates.sparkSession, _build_ranking_rows(_fit_subsets(rates)[1]), _RANKING_SCHEMA
    )


def phase_boxplot_stats(rates: DataFrame) -> DataFrame:
    """Compute box-plot statistics of the scoring rate per phase, for winners and losers."""
    return box_stats(unpivot_phase_economy(rates), "economy", ["phase", "win"])


def run(rates: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Fit a logistic regression of `win` on all three phase rates, with Wald tests."""
    spark = rates.sparkSession
    (n_rows, fits), _ = run_concurrently(
        lambda: _fit_subsets(rates),
        lambda: warehouse.table("box_stats").replace(phase_boxplot_stats(rates)),
    )
    warehouse.table("subset_aic").replace(
        create_small_df(spark, _build_ranking_rows(fits), _RANKING_SCHEMA)
    )
    terms = build_coefficient_rows(
        fits[PHASES], list(PHASE_RATES.values()), "log_likelihood", "aic"
    )
    coefficients = create_small_df(
        spark, ({**term, "n_rows": n_rows} for term in terms), _TERMS_SCHEMA
    )
    return coefficients.withColumnRenamed("statistic", "z")
