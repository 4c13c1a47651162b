"""Find similar players by the cosine similarity of their standardised profiles."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.models.neighbors import nearest_neighbors, unit_vector
from creaseline.models.scaling import with_principal_components, standardize
from creaseline.operators.players import (
    PROFILE_KEY,
    PROFILE_MEASURES,
    batter_profiles,
    bowler_profiles,
)
from creaseline.operators.relational import union_labelled
from creaseline.runtime import map_concurrently, materialize, create_small_df
from creaseline.sources.warehouse import Warehouse

NUM_NEIGHBORS = 5

# Similarities equal to this many decimal places are ties, which are broken by player name.
_TIE_DECIMALS = 9

_SIMILAR_PLAYERS_SCHEMA = {
    "rank": "int",
    **dict.fromkeys(("query_player", "query_grade", *PROFILE_KEY), "string"),
    "similarity": "double",
}


class Profiles:
    """The standardised batter and bowler profiles of a season."""

    def __init__(self, batting: DataFrame, bowling: DataFrame):
        raw = {"batter": batter_profiles(batting), "bowler": bowler_profiles(bowling)}
        scaled = map_concurrently(
            lambda role: standardize(materialize(raw[role]), PROFILE_MEASURES[role]),
            raw,
        )
        self.by_role = dict(zip(raw, scaled))

    def similar_to(self, name: str, n_neighbors: int = NUM_NEIGHBORS) -> DataFrame:
        """Return, per role, the profiles most similar to the first whose name contains `name`."""
        return self._per_role(
            lambda df, feature_cols: _find_similar_players(
                df, feature_cols, name, n_neighbors
            )
        )

    def nearest(self, n_neighbors: int = NUM_NEIGHBORS) -> DataFrame:
        """Return each profile's nearest neighbours within its role."""
        return self._per_role(
            lambda df, feature_cols: nearest_neighbors(
                df, PROFILE_KEY, feature_cols, n_neighbors
            )
        )

    def projection(self) -> DataFrame:
        """Project each profile onto the first two principal components of its role."""
        return self._per_role(
            lambda df, feature_cols: with_principal_components(df, feature_cols).select(
                *PROFILE_KEY, "pc1", "pc2"
            )
        )

    def _per_role(
        self, transform: Callable[[DataFrame, tuple[str, ...]], DataFrame]
    ) -> DataFrame:
        profiles = self.by_role
        results = map_concurrently(
            lambda role: transform(profiles[role], PROFILE_MEASURES[role]), profiles
        )
        return union_labelled("role", dict(zip(profiles, results)))


def _find_similar_players(
    df: DataFrame, feature_cols: tuple[str, ...], name: str, n_neighbors: int
) -> DataFrame:
    unit_vectors = df.select(
        *PROFILE_KEY, F.array(*unit_vector(feature_cols)).alias("direction")
    )
    query = (
        unit_vectors.filter(F.col("player").contains(name))
        .orderBy(*PROFILE_KEY)
        .first()
    )
    if query is None:
        return create_small_df(df.sparkSession, [], _SIMILAR_PLAYERS_SCHEMA)
    cosine_similarity = sum(
        F.col("direction")[i] * component for i, component in enumerate(query.direction)
    )
    neighbors = (
        unit_vectors.filter(
            (F.col("player") != query.player) | (F.col("grade") != query.grade)
        )
        .withColumn("similarity", cosine_similarity)
        .orderBy(F.round("similarity", _TIE_DECIMALS).desc(), *PROFILE_KEY)
        .take(n_neighbors)
    )
    query_fields = {"query_player": query.player, "query_grade": query.grade}
    ranked_rows = (
        {**row.asDict(), **query_fields, "rank": rank}
        for rank, row in enumerate(neighbors, 1)
    )
    return create_small_df(df.sparkSession, ranked_rows, _SIMILAR_PLAYERS_SCHEMA)


def run(
    batting: DataFrame, bowling: DataFrame, warehouse: Warehouse, name: str
) -> DataFrame:
    """Return the five batters and five bowlers most similar to the player matching `name`."""
    profiles = Profiles(batting, bowling)
    warehouse.table("projection").replace(profiles.projection())
    return profiles.similar_to(name)
