"""DuckDB SQL equivalents of the `prediction` reports that need no fitted model."""

from creaseline.operators.match_features import SELECTED_FEATURES
from creaseline.queries.matches_sql import (
    DERIVED_FEATURES,
    MATCH_LABELS,
    TEAM_KEY_SQL,
    TEAM_MATCH_FEATURES,
)

HOLDOUT_SPLIT_WEIGHTS = f"""
WITH divided AS (
    SELECT {TEAM_KEY_SQL}, won, if(round = max(round) OVER (), 'test', 'train') AS split
    FROM ({MATCH_LABELS}))
SELECT *, CASE WHEN split = 'train' AND abs(avg(won) OVER side - 0.5) > 0.10
    THEN count(*) OVER side / (2 * count(*) OVER (PARTITION BY split, won)) ELSE 1 END AS weight
FROM divided WINDOW side AS (PARTITION BY split)
"""

CLASS_BALANCE = f"""
SELECT split, count(*) AS n_rows, count(*) FILTER (won = 1) AS n_wins,
    count(*) FILTER (won = 0) AS n_losses, avg(won) AS win_rate, bool_or(weight <> 1) AS is_weighted
FROM ({HOLDOUT_SPLIT_WEIGHTS}) GROUP BY split
"""


def _z_score_sql(name: str) -> str:
    over_train_rows = f"(if(split = 'train', {name}, NULL)) OVER ()"
    z_score = f"({name} - avg{over_train_rows}) / stddev_pop{over_train_rows}"
    return f"CASE WHEN min{over_train_rows} < max{over_train_rows} THEN {z_score} ELSE 0 END AS {name}"


STANDARDIZED_FEATURES = f"""
SELECT {TEAM_KEY_SQL}, won, split, {", ".join(map(_z_score_sql, SELECTED_FEATURES))}
FROM ({HOLDOUT_SPLIT_WEIGHTS})
JOIN ({TEAM_MATCH_FEATURES}) USING ({TEAM_KEY_SQL}, won)
JOIN ({DERIVED_FEATURES}) USING ({TEAM_KEY_SQL})
"""

_BASELINE = f"""
SELECT split, won, bat_avg_per_wicket AS score, (bat_avg_per_wicket >= 20)::INT AS predicted
FROM ({HOLDOUT_SPLIT_WEIGHTS}) JOIN ({DERIVED_FEATURES}) USING ({TEAM_KEY_SQL})
"""

CONFUSION_MATRIX = f"""
SELECT split,
    count(*) FILTER (won = 0 AND predicted = 0) AS tn,
    count(*) FILTER (won = 0 AND predicted = 1) AS fp,
    count(*) FILTER (won = 1 AND predicted = 0) AS fn,
    count(*) FILTER (won = 1 AND predicted = 1) AS tp,
    (tn + tp) / count(*) AS accuracy, accuracy - 0.5 AS above_chance,
    fp / nullif(tn + fp, 0) AS loss_error_rate, fn / nullif(fn + tp, 0) AS win_error_rate
FROM ({_BASELINE}) GROUP BY split
"""

CLASSIFICATION_REPORT = f"""
WITH calls AS (SELECT won, predicted, unnest([0, 1]) AS class FROM ({_BASELINE})),
classes AS (
    SELECT if(class = 1, 'win', 'loss') AS label,
        coalesce(avg((won = class)::INT) FILTER (predicted = class), 0) AS p,
        coalesce(avg((predicted = class)::INT) FILTER (won = class), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1,
        count(*) FILTER (won = class) AS n, avg((won = predicted)::INT) AS accuracy
    FROM calls GROUP BY class)
SELECT label, p AS "precision", r AS recall, f1, n AS support, accuracy FROM classes
UNION ALL SELECT 'macro_avg', avg(p), avg(r), avg(f1), sum(n)::BIGINT, max(accuracy) FROM classes
UNION ALL SELECT 'weighted_avg', sum(n * p) / sum(n), sum(n * r) / sum(n), sum(n * f1) / sum(n),
    sum(n)::BIGINT, max(accuracy) FROM classes
"""

ROC_CURVE = f"""
WITH calls AS ({_BASELINE}),
ranked AS (
    SELECT won, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS place
    FROM calls),
area AS (
    SELECT (sum(won * place) - sum(won) * (sum(won) + 1) / 2) / nullif(sum(won) * sum(1 - won), 0)
    FROM ranked)
SELECT row_number() OVER falling AS point, score AS threshold,
    (sum(sum(won)) OVER falling)::BIGINT AS tp, (sum(sum(1 - won)) OVER falling)::BIGINT AS fp,
    coalesce(sum(sum(won)) OVER falling / nullif(sum(sum(won)) OVER (), 0), 0) AS tpr,
    coalesce(sum(sum(1 - won)) OVER falling / nullif(sum(sum(1 - won)) OVER (), 0), 0) AS fpr,
    coalesce((FROM area), 0.5) AS auc
FROM calls GROUP BY score WINDOW falling AS (ORDER BY score DESC)
"""
