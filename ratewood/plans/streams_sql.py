"""DuckDB SQL equivalents of the final outputs of the jobs in `ratewood.plans.streams`."""

from ratewood.plans.scoring_sql import STATUS_EXPR
from ratewood.plans.shared_sql import (
    CELL_COLUMNS_SQL,
    LATEST_POLICIES_CTES,
    REQUESTS_CTE,
    tree_traversal_sql,
)

STREAMED_ANSWERS = f"""
WITH RECURSIVE {REQUESTS_CTE}, {tree_traversal_sql("requests")}
SELECT request_id, {STATUS_EXPR} AS status, prediction
FROM scoring_requests LEFT JOIN predicted ON cell = [{CELL_COLUMNS_SQL}]
"""

ANSWERS_BY_LATEST_MODEL = f"""
WITH RECURSIVE {REQUESTS_CTE}, {tree_traversal_sql("requests", "true")},
routed AS (
    SELECT request_id, cell,
           (SELECT saved.model_name FROM saved_models AS saved
            WHERE saved_at <= coalesce(requested_at, received_at)
            ORDER BY saved_at DESC, saved.model_name DESC LIMIT 1) AS model_name
    FROM requests)
SELECT request_id, model_name AS model_used,
       if(model_name IS NULL, 'missing_model', {STATUS_EXPR}) AS status, prediction
FROM routed LEFT JOIN predicted USING (model_name, cell)
"""

DAILY_SCORING_FIGURES = f"""
WITH RECURSIVE {REQUESTS_CTE}, {tree_traversal_sql("requests", "true")}
SELECT CAST(coalesce(requested_at, received_at) AS DATE) AS request_day, model_name,
       count(*) AS n_requests, count(*) - count(prediction) AS n_failed,
       count(*) FILTER (received_at > requested_at + INTERVAL 1 HOUR) AS n_late,
       avg(prediction) AS mean_prediction
FROM requests LEFT JOIN predicted USING (model_name, cell) GROUP BY ALL
"""

CURRENT_CELL_RATES = f"""
WITH {LATEST_POLICIES_CTES}
SELECT {CELL_COLUMNS_SQL}, count(*) AS n_policies, CAST(sum(claimnb) AS BIGINT) AS claims,
       sum(exposure) AS exposure, sum(claimnb) / sum(exposure) AS frequency
FROM merged WHERE claimnb >= 0 AND exposure > 0 AND isfinite(exposure) GROUP BY ALL
"""
