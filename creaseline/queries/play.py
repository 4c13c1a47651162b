"""In-play queries at delivery, over and phase grain."""

from pyspark.sql import DataFrame, SparkSession

from creaseline.operators import deliveries, inplay
from creaseline.operators.summaries import approximate_quartiles
from creaseline.plans.studies.phases import phase_boxplot_stats
from creaseline.sources.tables import read_table


def delivery_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery with the running score, wickets down, partnership and over total."""
    return deliveries.delivery_metrics(read_table(spark, data_dir, "balls"))


def inplay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the match state after each over, with innings numbered alphabetically."""
    return inplay.inplay_features(read_table(spark, data_dir, "overs"))


def inplay_features_by_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the match state after each over, treating the team batting second as chasing."""
    return inplay.inplay_features(read_table(spark, data_dir, "overs"), by_play=True)


def overs_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort overs by match, batting label and ascending over number (source order is descending)."""
    return inplay.sort_overs(read_table(spark, data_dir, "overs"))


def phase_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each innings' runs per over in the three phases, imputing phases it never reached."""
    return inplay.phase_economy(read_table(spark, data_dir, "overs"))


def phase_economy_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the phase run rates to one row per innings and phase for plotting."""
    return inplay.unpivot_phase_economy(phase_economy(spark, data_dir))


def phase_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact run rate quartiles, whiskers and outlier counts by phase and outcome."""
    return phase_boxplot_stats(phase_economy(spark, data_dir))


def phase_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate run rate quartiles by grade, phase and outcome."""
    economy_df = phase_economy_long(spark, data_dir)
    return approximate_quartiles(economy_df, "economy", ["grade", "phase", "win"])
