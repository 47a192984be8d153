"""DuckDB SQL equivalents of the vote queries."""

from wickline.queries.datasets_sql import SPLIT_CTE
from wickline.queries.ingestion_sql import CURRENT_CTE
from wickline.queries.labels_sql import OUTCOMES_CTE

VOTE_PIVOT_SQL = ", ".join(
    f"max(vote) FILTER (model = '{model}') AS vote_{model}"
    for model in ("rf", "xgb", "lgbm")
)
# With at most three votes, any two that match form a majority; otherwise all votes are tied.
_AGREED_VOTE_SQL = "CASE WHEN vote_rf IN (vote_xgb, vote_lgbm) THEN vote_rf WHEN vote_xgb = vote_lgbm THEN vote_xgb END"
BATCH_WINNER_SQL = f"coalesce({_AGREED_VOTE_SQL}, least(vote_rf, vote_xgb, vote_lgbm))"
SERVING_WINNER_SQL = f"coalesce({_AGREED_VOTE_SQL}, vote_rf, vote_xgb, vote_lgbm)"
_SIGNAL_NAME_SQL = f"['neutral', 'pump', 'crash'][{SERVING_WINNER_SQL} + 1]"
_VOTE_COUNT_SQL = "list_count([vote_rf, vote_xgb, vote_lgbm])::INT"
_AGREE_COUNT_SQL = (
    f"len([v FOR v IN [vote_rf, vote_xgb, vote_lgbm] IF v = {SERVING_WINNER_SQL}])::INT"
)
MAJORITY_COLUMNS_SQL = f"vote_rf AS pred_rf, vote_xgb AS pred_xgb, vote_lgbm AS pred_lgbm, {BATCH_WINNER_SQL} AS pred_majority"
SIGNAL_COLUMNS_SQL = f"{_SIGNAL_NAME_SQL} AS signal, {_AGREE_COUNT_SQL} / nullif({_VOTE_COUNT_SQL}, 0) AS confidence, vote_rf, vote_xgb, vote_lgbm"

VOTES_CTE = f"""
votes AS (
    SELECT symbol, timeframe, open_time, model, arg_max(vote, vote_id) AS vote
    FROM vote_log WHERE model IN ('rf', 'xgb', 'lgbm') AND vote IN (0, 1, 2) GROUP BY ALL
), ballots AS (SELECT symbol, timeframe, open_time, {VOTE_PIVOT_SQL} FROM votes GROUP BY ALL)"""

_GROUND_TRUTH_CTE = f"""{CURRENT_CTE}, {OUTCOMES_CTE}, {VOTES_CTE},
truth AS (SELECT * FROM outcomes WHERE isfinite(future_return_6)),
judged AS (SELECT * FROM votes JOIN truth USING (symbol, timeframe, open_time))"""


def metrics_cte(keys: str) -> str:
    """Build the confusion ``matrix``, per-class ``report`` and ``scorecard`` CTEs over ``judged``, grouped by ``keys``."""
    return f"""
seen AS (SELECT DISTINCT {keys}, unnest([label, vote]) AS class_id FROM judged),
matrix AS (
    SELECT {keys}, label AS true_class, vote AS predicted_class, count(open_time) AS n
    FROM (SELECT {keys}, a.class_id AS label, b.class_id AS vote FROM seen a JOIN seen b USING ({keys}))
    LEFT JOIN judged USING ({keys}, label, vote) GROUP BY ALL
), report AS (
    SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM (
        SELECT {keys}, class_id, coalesce(avg((label = vote)::INT) FILTER (vote = class_id), 0) AS precision,
            coalesce(avg((label = vote)::INT) FILTER (label = class_id), 0) AS recall,
            count(*) FILTER (label = class_id) AS support
        FROM seen JOIN judged USING ({keys}) GROUP BY ALL
    )
), scorecard AS (
    SELECT * FROM (SELECT {keys}, count(*) AS n, avg((label = vote)::INT) AS accuracy FROM judged GROUP BY ALL) JOIN (
        SELECT {keys}, avg(precision) AS precision_macro, avg(recall) AS recall_macro, avg(f1) AS f1_macro,
            sum(precision * support) / sum(support) AS precision_weighted,
            sum(recall * support) / sum(support) AS recall_weighted, sum(f1 * support) / sum(support) AS f1_weighted
        FROM report GROUP BY ALL
    ) USING ({keys})
)"""


VOTE_MAJORITY = f"WITH {VOTES_CTE} SELECT symbol, timeframe, open_time, {MAJORITY_COLUMNS_SQL} FROM ballots"
VOTE_SIGNAL = f"WITH {VOTES_CTE} SELECT symbol, timeframe, open_time, {SIGNAL_COLUMNS_SQL} FROM ballots"

SIGNAL_DISTRIBUTION = f"""
SELECT symbol, timeframe, pred_majority, ['neutral', 'pump', 'crash'][pred_majority + 1] AS signal,
    count(*) AS n_candles, count(*) / sum(count(*)) OVER (PARTITION BY symbol, timeframe) AS share
FROM ({VOTE_MAJORITY}) GROUP BY symbol, timeframe, pred_majority
"""

MODEL_AGREEMENT = f"""
WITH {VOTES_CTE}
SELECT symbol, timeframe, a.model AS model_a, b.model AS model_b, count(*) AS n_both,
    count(*) FILTER (a.vote = b.vote) AS n_same, count(*) FILTER (a.vote + b.vote = 3) AS n_opposite,
    avg((a.vote = b.vote)::INT) AS agreement
FROM votes a JOIN votes b USING (symbol, timeframe, open_time)
WHERE a.model || ' ' || b.model IN ('rf xgb', 'rf lgbm', 'xgb lgbm') GROUP BY ALL
"""

_PER_MODEL_METRICS_SQL = (
    f"WITH {_GROUND_TRUTH_CTE}, {metrics_cte('symbol, timeframe, model')}"
)
CONFUSION_MATRIX = f"{_PER_MODEL_METRICS_SQL} SELECT * FROM matrix"
CLASSIFICATION_REPORT = (
    f"{_PER_MODEL_METRICS_SQL} SELECT * EXCLUDE (support), support FROM report"
)
MODEL_SCORECARD = f"{_PER_MODEL_METRICS_SQL} SELECT * FROM scorecard"

ENSEMBLE_VS_BASELINE = f"""
WITH {_GROUND_TRUTH_CTE}
SELECT *, n_correct / n_candles AS accuracy, n_neutral / n_candles AS baseline_accuracy,
    n_correct > n_neutral AS beats_baseline
FROM (
    SELECT symbol, timeframe, count(*) AS n_candles, count(*) FILTER ({BATCH_WINNER_SQL} = label) AS n_correct,
        count(*) FILTER (label = 0) AS n_neutral
    FROM ballots JOIN truth USING (symbol, timeframe, open_time) GROUP BY ALL
)
"""

SIGNAL_HIT_RATE = f"""
WITH {_GROUND_TRUTH_CTE}
SELECT timeframe, {_SIGNAL_NAME_SQL} AS signal, {_VOTE_COUNT_SQL} AS n_models, {_AGREE_COUNT_SQL} AS n_agree, count(*) AS n_candles,
    avg(({SERVING_WINNER_SQL} = label)::INT) AS hit_rate, avg(future_return_6) AS mean_future_return
FROM ballots JOIN truth USING (symbol, timeframe, open_time) GROUP BY ALL
"""

METRICS_DOCUMENT = f"""
WITH RECURSIVE {SPLIT_CTE}, {VOTES_CTE}, judged AS (
    SELECT symbol, open_time, model, split, label, vote FROM votes JOIN splits USING (symbol, timeframe, open_time)
    WHERE timeframe = '4h' AND split != 'train'
), {metrics_cte("symbol, model, split")}
SELECT symbol, model, split, n AS support, accuracy, f1_macro, f1_weighted, classes, confusion_matrix
FROM scorecard JOIN (
    SELECT symbol, model, split, string_agg(true_class, ',' ORDER BY true_class) AS classes,
        to_json(list(counts ORDER BY true_class))::VARCHAR AS confusion_matrix
    FROM (SELECT symbol, model, split, true_class, list(n ORDER BY predicted_class) AS counts FROM matrix GROUP BY ALL)
    GROUP BY ALL
) USING (symbol, model, split)
"""
