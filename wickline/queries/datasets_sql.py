"""DuckDB SQL equivalents of the training data queries."""

from wickline.queries.labels_sql import LABELED_CTE
from wickline.schemas import FEATURES


def double_list_sql(columns: list[str]) -> str:
    """Return a SQL list expression of the given columns, each cast to DOUBLE."""
    return "[" + ", ".join(f'"{name}"::DOUBLE' for name in columns) + "]"


SPLIT_CTE = f"""{LABELED_CTE}, splits AS (
    SELECT *, CASE WHEN n - position <= n * 15 // 100 THEN 'test'
                   WHEN n - position <= n * 15 // 100 + n // 10 THEN 'validation' ELSE 'train' END AS split
    FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, timeframe ORDER BY open_time) - 1 AS position,
            count(*) OVER (PARTITION BY symbol, timeframe) AS n
        FROM labeled
    )
)"""

_SCALED_CTE = f"""{SPLIT_CTE}, cells AS (
    SELECT symbol, timeframe, open_time, split, label, unnest({list(FEATURES)}) AS feature,
        unnest(range({len(FEATURES)}))::INT AS position, unnest({double_list_sql(list(FEATURES))}) AS x
    FROM splits
), scalers AS (
    SELECT symbol, timeframe, feature, position, count(*) AS n_train, avg(x) AS mean,
        CASE WHEN count(DISTINCT x) = 1 THEN 1 ELSE stddev_pop(x) END AS scale
    FROM cells WHERE split = 'train' GROUP BY ALL
), scaled AS (SELECT cells.*, (x - mean) / scale AS z FROM cells JOIN scalers USING (symbol, timeframe, feature))"""

TIME_SPLIT = f"WITH RECURSIVE {SPLIT_CTE} SELECT symbol, timeframe, open_time, position, split, label FROM splits"

SPLIT_SUMMARY_PURGED = f"""
WITH RECURSIVE {SPLIT_CTE}
SELECT symbol, timeframe, split, count(*) FILTER (NOT kept) AS n_removed, count(*) FILTER (kept) AS n_rows,
    min(open_time) FILTER (kept) AS first_open_time, max(open_time) FILTER (kept) AS last_open_time,
    count(*) FILTER (kept AND label = 0) AS n_neutral, count(*) FILTER (kept AND label = 1) AS n_pump,
    count(*) FILTER (kept AND label = 2) AS n_crash
FROM (
    SELECT *, split = 'test'
        OR row_number() OVER (PARTITION BY symbol, timeframe, split ORDER BY open_time DESC) > 6 AS kept
    FROM splits
) GROUP BY ALL
"""

CLASS_WEIGHTS = f"""
WITH RECURSIVE {SPLIT_CTE}
SELECT *, n_train / (n_classes * n_class) AS weight
FROM (SELECT symbol, timeframe, label, count(*) AS n_class FROM splits WHERE split = 'train' GROUP BY ALL)
JOIN (
    SELECT symbol, timeframe, count(*) AS n_train, count(DISTINCT label)::INT AS n_classes
    FROM splits WHERE split = 'train' GROUP BY ALL
) USING (symbol, timeframe)
"""

SCALER_STATS = f"WITH RECURSIVE {_SCALED_CTE} SELECT * FROM scalers"

TRAINING_MATRIX = f"""
WITH RECURSIVE {_SCALED_CTE}
SELECT symbol, timeframe, open_time, split, label,
    {", ".join(f"max(z) FILTER (feature = '{name}') AS z_{name}" for name in FEATURES)}
FROM scaled GROUP BY ALL
"""

FEATURE_DRIFT = f"""
WITH RECURSIVE {_SCALED_CTE}
SELECT symbol, timeframe, split, feature, count(*) AS n_rows, avg(z) AS mean_z, stddev_pop(z) AS stddev_z,
    max(abs(z)) AS max_abs_z
FROM scaled WHERE split != 'train' GROUP BY ALL
"""

NUMERIC_COLUMNS = [
    *FEATURES,
    "target_close_shift_6",
    "future_return_6",
    "label",
    "label_binary",
]
FEATURE_LEAKAGE_AUDIT = f"""
WITH RECURSIVE {LABELED_CTE}
SELECT audit.*, feature IN ('target_close_shift_6', 'future_return_6') AS looks_ahead,
    coalesce(list_contains(features, feature), false) AS in_manifest
FROM (
    SELECT symbol, feature, count(*) AS n_rows,
        CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT label) > 1 THEN corr(x, label_binary) END AS correlation
    FROM (
        SELECT *, unnest({NUMERIC_COLUMNS[:-2]}) AS feature, unnest({double_list_sql(NUMERIC_COLUMNS[:-2])}) AS x
        FROM labeled WHERE timeframe = '4h'
    ) GROUP BY ALL
) audit LEFT JOIN model_bundles USING (symbol)
"""
