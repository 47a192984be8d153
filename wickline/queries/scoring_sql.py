"""DuckDB SQL equivalents of the scoring queries. Decision trees are traversed with a recursive CTE."""

from wickline.queries.datasets_sql import NUMERIC_COLUMNS, double_list_sql
from wickline.queries.indicators_sql import (
    SERVING_CTE,
    SERVING_COLUMNS_SQL,
    indicators_cte,
)
from wickline.queries.ingestion_sql import CURRENT_CTE
from wickline.queries.labels_sql import LABELED_CTE
from wickline.queries.votes_sql import (
    VOTE_PIVOT_SQL,
    SERVING_WINNER_SQL,
    BATCH_WINNER_SQL,
    MAJORITY_COLUMNS_SQL,
    SIGNAL_COLUMNS_SQL,
    metrics_cte,
)
from wickline.schemas import FEATURES, INDICATORS, SERVING_FEATURES

SERVING_COLUMNS = list(SERVING_FEATURES)

INVENTORY_CTE = f"""
inventory AS (
    SELECT symbol, CASE
        WHEN features IS NULL OR len(features) = 0 OR list_count(features) < len(features) THEN 'no_manifest'
        WHEN len(scaler_mean) IS DISTINCT FROM len(features) OR len(scaler_scale) IS DISTINCT FROM len(features)
            OR len([x FOR x IN scaler_mean IF isfinite(x)]) < len(features)
            OR len([x FOR x IN scaler_scale IF isfinite(x) AND x != 0]) < len(features) THEN 'no_scaler'
        WHEN coalesce(trees, 0) = 0 THEN 'no_models' ELSE 'ok' END AS status,
        coalesce(len(features), 0)::INT AS n_features,
        coalesce(len([x FOR x IN features IF list_contains({NUMERIC_COLUMNS}, x) IS NOT TRUE]), 0)::INT AS n_unknown,
        coalesce(array_to_string([m FOR m IN ['rf', 'xgb', 'lgbm'] IF list_contains(names, m)], ','), '') AS models,
        coalesce(trees, 0) AS n_trees
    FROM model_bundles FULL JOIN (
        SELECT symbol, list(DISTINCT model) AS names, count(*) FILTER (model IN ('rf', 'xgb', 'lgbm')) AS trees
        FROM model_trees GROUP BY symbol
    ) USING (symbol)
), usable AS (SELECT * FROM model_bundles JOIN inventory USING (symbol) WHERE status = 'ok'),
nodes AS (
    SELECT symbol, model, tree_id, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true)
    FROM model_trees WHERE model IN ('rf', 'xgb', 'lgbm')
)"""


def _align_features_sql(source: str, manifests: str, columns: list[str]) -> str:
    """Return SQL that explodes ``source`` by manifest feature, with a null value for features not in ``columns``."""
    return f"""
    SELECT *, {double_list_sql(columns)}[list_position({columns}, feature)] AS x FROM (
        SELECT *, unnest(features) AS feature, (generate_subscripts(features, 1) - 1)::INT AS position
        FROM {source} JOIN {manifests} USING (symbol)
    )"""


def scoring_cte(source: str, columns: list[str]) -> str:
    """Return CTEs, ending in ``<source>_ballots``, that score ``source``. Rows must be unique by symbol and open time."""
    return f"""
{source}_inputs AS (
    SELECT symbol, open_time, position, feature, NOT list_contains({columns}, feature) AS absent,
        CASE WHEN absent THEN 0 ELSE x END AS value,
        (value - scaler_mean[position + 1]) / scaler_scale[position + 1] AS scaled
    FROM ({_align_features_sql(source, "usable", columns)})
), {source}_walks AS (
    SELECT symbol, open_time, model, tree_id, vector, 0 AS node, len(nodes) AS steps_left
    FROM (SELECT symbol, open_time, list(scaled ORDER BY position) AS vector FROM {source}_inputs GROUP BY ALL)
    JOIN model_trees USING (symbol) WHERE model IN ('rf', 'xgb', 'lgbm')
    UNION ALL
    SELECT symbol, open_time, model, tree_id, vector,
        CASE WHEN feature_pos >= 0 AND vector[feature_pos + 1] > threshold THEN right_child ELSE left_child END,
        steps_left - 1
    FROM {source}_walks JOIN nodes USING (symbol, model, tree_id, node) WHERE feature_pos IS NOT NULL AND steps_left > 0
), {source}_scores AS (
    SELECT *, list_position([score_0, score_1, score_2], greatest(score_0, score_1, score_2)) - 1 AS vote FROM (
        SELECT symbol, open_time, model, coalesce(sum(score_0), 0) AS score_0, coalesce(sum(score_1), 0) AS score_1,
            coalesce(sum(score_2), 0) AS score_2
        FROM {source}_walks LEFT JOIN (FROM nodes WHERE feature_pos IS NULL) USING (symbol, model, tree_id, node)
        GROUP BY ALL
    )
), {source}_ballots AS (SELECT symbol, open_time, {VOTE_PIVOT_SQL} FROM {source}_scores GROUP BY ALL)"""


def _served_cte(source: str, columns: list[str]) -> str:
    """Return a CTE that prepares each row of ``source`` for scoring as if it were the latest in its series."""
    return f"""
served AS (
    SELECT * REPLACE ({", ".join(f'CASE WHEN fallback THEN 0 ELSE "{name}" END AS "{name}"' for name in INDICATORS)})
    FROM (
        SELECT *, max(list_count({double_list_sql(columns)})) OVER series < {len(columns)} AS fallback,
            lead(open_time) OVER series IS NULL AS is_last
        FROM {source} WINDOW series AS (PARTITION BY symbol, timeframe ORDER BY open_time)
    )
)"""


SERVED_CTE = _served_cte("serving", SERVING_COLUMNS)

_HISTORY_CTE = f"""{LABELED_CTE}, {INVENTORY_CTE}, history AS (
    SELECT * FROM labeled WHERE timeframe = '4h' AND symbol IN (SELECT symbol FROM usable WHERE n_unknown = 0)
), {scoring_cte("history", NUMERIC_COLUMNS)}"""

# Treat each request as a series, using its ID as the timeframe and list positions as open times.
_REQUESTS_CTE = f"""
flagged AS (
    SELECT *, coalesce(len(candles), 0)::INT AS n_candles,
        [len([x FOR x IN [c.open, c.high, c.low, c.close, c.volume] IF isfinite(x)]) < 5 FOR c IN candles] AS bad
    FROM (SELECT DISTINCT ON (request_id) * FROM signal_requests)
), validated AS (
    SELECT *, CASE WHEN coin IS NULL THEN 'no_coin' WHEN n_candles = 0 THEN 'no_candles'
        WHEN list_bool_or(bad) THEN 'bad_candle' WHEN n_candles < 50 THEN 'short' ELSE 'ok' END AS status
    FROM flagged
), sent AS (
    SELECT coin AS symbol, request_id AS timeframe, generate_subscripts(candles, 1) AS open_time,
        unnest(candles, recursive := true)
    FROM validated WHERE status IN ('ok', 'short')
), {indicators_cte("serving", "sent", serving=True)}, {SERVED_CTE},
asked AS (SELECT * REPLACE (timeframe AS open_time) FROM served WHERE is_last),
{INVENTORY_CTE}, {scoring_cte("asked", SERVING_COLUMNS)}"""

BUNDLE_INVENTORY = f"WITH {INVENTORY_CTE} SELECT * FROM inventory"

MODEL_SCORES = f"WITH RECURSIVE {_HISTORY_CTE} SELECT * RENAME (vote AS prediction) FROM history_scores"

PREDICT_BATCH = f"""
WITH RECURSIVE {_HISTORY_CTE}
SELECT symbol, open_time, close, label, {MAJORITY_COLUMNS_SQL} FROM history JOIN history_ballots USING (symbol, open_time)
"""

PREDICTION_PREVIEW = f"""
SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY open_time))::INT AS rank, * EXCLUDE (symbol)
FROM ({PREDICT_BATCH}) QUALIFY rank <= 5
"""

PREDICT_ALL_REPORT = f"""
WITH RECURSIVE {_HISTORY_CTE}
SELECT symbol, CASE WHEN coalesce(status, 'no_manifest') = 'no_manifest' THEN 'no_manifest'
        WHEN n_unknown > 0 THEN 'unknown_feature' ELSE status END AS status,
    count(*) AS n_input, count(*) FILTER ({BATCH_WINNER_SQL} = 0) AS n_neutral, count(*) FILTER ({BATCH_WINNER_SQL} = 1) AS n_pump,
    count(*) FILTER ({BATCH_WINNER_SQL} = 2) AS n_crash
FROM labeled LEFT JOIN inventory USING (symbol) LEFT JOIN history_ballots USING (symbol, open_time)
WHERE timeframe = '4h' GROUP BY ALL
"""

EXPORT_MODEL_INPUT = f"""
WITH RECURSIVE {LABELED_CTE}, {INVENTORY_CTE}
SELECT symbol, open_time, position, feature, x AS value FROM ({_align_features_sql("labeled", "model_bundles", NUMERIC_COLUMNS)})
WHERE timeframe = '4h' AND symbol IN (SELECT symbol FROM watchlist JOIN inventory USING (symbol) WHERE n_unknown = 0)
"""


def _latest_signal_sql(serving: bool, columns: list[str]) -> str:
    return f"""
WITH RECURSIVE {CURRENT_CTE}, {indicators_cte("profile", "current", serving)}, {_served_cte("profile", columns)},
{INVENTORY_CTE}, latest AS (SELECT * FROM served WHERE timeframe = '4h' AND is_last), {scoring_cte("latest", columns)}
SELECT symbol, open_time, close, {SIGNAL_COLUMNS_SQL} FROM latest JOIN latest_ballots USING (symbol, open_time)
"""


LATEST_SIGNAL = _latest_signal_sql(serving=True, columns=SERVING_COLUMNS)
LATEST_SIGNAL_AS_TRAINED = f"""
SELECT signals.*, len([name FOR name IN features IF name NOT IN {list(FEATURES)}])::INT AS n_absent
FROM ({_latest_signal_sql(serving=False, columns=list(FEATURES))}) signals JOIN model_bundles USING (symbol)
"""

SAVED_MODEL_SCORECARD = f"""
WITH RECURSIVE {_HISTORY_CTE},
judged AS (SELECT symbol, open_time, model, label, vote FROM history_scores JOIN history USING (symbol, open_time)),
{metrics_cte("symbol, model")}
SELECT symbol, model, n, accuracy, baseline_accuracy, f1_macro
FROM scorecard JOIN (SELECT symbol, avg((label = 0)::INT) AS baseline_accuracy FROM history GROUP BY ALL) USING (symbol)
"""

PROFILE_SIGNAL_SKEW = f"""
WITH RECURSIVE {_HISTORY_CTE}, {SERVING_CTE},
live AS (SELECT * FROM serving WHERE timeframe = '4h'), {scoring_cte("live", SERVING_COLUMNS)}
SELECT symbol, batch_class, serving_class, count(*) AS n_candles,
    count(*) / sum(count(*)) OVER (PARTITION BY symbol) AS share
FROM (SELECT symbol, open_time, {BATCH_WINNER_SQL} AS batch_class FROM history_ballots)
JOIN (SELECT symbol, open_time, {SERVING_WINNER_SQL} AS serving_class FROM live_ballots) USING (symbol, open_time)
GROUP BY symbol, batch_class, serving_class
"""

REQUEST_VALIDATION = f"""
WITH RECURSIVE {_REQUESTS_CTE}
SELECT request_id, coin, status, n_candles, coalesce(len([b FOR b IN bad IF b]), 0)::INT AS n_bad,
    list_position(bad, true) - 1 AS first_bad
FROM validated
"""

REQUEST_FEATURES = f"""
WITH RECURSIVE {_REQUESTS_CTE}
SELECT open_time AS request_id, symbol AS coin, fallback, {SERVING_COLUMNS_SQL} FROM asked
"""

REQUEST_FEATURE_ALIGNMENT = f"""
WITH RECURSIVE {_REQUESTS_CTE}
SELECT open_time AS request_id, position, feature, absent, value, scaled FROM asked_inputs
"""

REQUEST_SIGNALS = f"""
WITH RECURSIVE {_REQUESTS_CTE}
SELECT request_id, coin,
    CASE WHEN status NOT IN ('ok', 'short') THEN 'invalid' WHEN symbol IS NULL THEN 'no_model' ELSE 'ok' END AS status,
    {SIGNAL_COLUMNS_SQL}
FROM validated LEFT JOIN asked_ballots ON open_time = request_id
"""
