"""DuckDB SQL equivalents of the queries in `ratewood.plans.scoring`."""

from ratewood.plans.loading_sql import PARSED_LINES, PARSED_MESSAGES
from ratewood.plans.shared_sql import (
    CELL_COLUMNS_SQL,
    LATEST_POLICIES_CTES,
    REQUESTS_CTE,
    tree_traversal_sql,
)

STATUS_EXPR = "if(prediction IS NULL, 'unseen_level', 'ok')"
ALL_POLICIES_CTE = (
    f"all_policies AS (SELECT *, [{CELL_COLUMNS_SQL}] AS cell FROM policies)"
)

SCORED_POLICIES = f"""
WITH RECURSIVE {ALL_POLICIES_CTE}, {tree_traversal_sql("all_policies")}
SELECT row_no, idpol, {STATUS_EXPR} AS status, prediction
FROM all_policies LEFT JOIN predicted USING (cell)
"""

ANSWERS_BY_NAMED_MODEL = f"""
WITH RECURSIVE {REQUESTS_CTE}, {tree_traversal_sql("requests", "true")}
SELECT request_id, model_name,
       if(model_name IN (SELECT model_name FROM saved_models), {STATUS_EXPR}, 'missing_model') AS status,
       prediction,
       if(exposure > 0 AND isfinite(exposure), prediction * exposure, NULL) AS expected_claims
FROM requests LEFT JOIN predicted USING (model_name, cell)
"""

LENIENT_ANSWERS = f"""
WITH RECURSIVE {REQUESTS_CTE}, {tree_traversal_sql("requests")}
SELECT request_id, n_unseen, prediction FROM requests JOIN lenient USING (cell)
"""

RECORD_ANSWERS = f"""
WITH RECURSIVE {PARSED_MESSAGES},
asked AS (
    SELECT message_id, record_no, list(text ORDER BY no) AS cell, list(type ORDER BY no) AS types,
           list(key ORDER BY no) AS keys
    FROM records
    CROSS JOIN (VALUES (1, 'Area'), (2, 'VehBrand'), (3, 'VehGas'), (4, 'Region')) AS k(no, key)
    LEFT JOIN members USING (message_id, record_no, key)
    GROUP BY message_id, record_no),
{tree_traversal_sql("asked")},
judged AS (
    SELECT *, [keys[i] FOR i IN [1, 2, 3, 4] IF types[i] IS NULL][1] AS absent,
           [keys[i] FOR i IN [1, 2, 3, 4]
            IF types[i] NOT IN ('VARCHAR', 'NULL') OR slots[i] IS NULL][1] AS unseen
    FROM asked JOIN lenient USING (cell))
SELECT message_id, record_no,
       CASE WHEN absent IS NOT NULL THEN 'missing_field'
            WHEN unseen IS NOT NULL THEN 'unseen_level' ELSE 'ok' END AS status,
       coalesce(absent, unseen) AS bad_field, if(status = 'ok', prediction, NULL) AS prediction
FROM judged
UNION ALL
SELECT message_id, -1, 'bad_payload', NULL, NULL FROM messages WHERE NOT is_good
"""

RESCORED_POLICIES = f"""
WITH RECURSIVE {LATEST_POLICIES_CTES},
changed AS (
    SELECT updated.idpol, stored.cell AS old_cell, updated.cell AS new_cell
    FROM updated LEFT JOIN stored USING (idpol) WHERE updated.cell IS DISTINCT FROM stored.cell),
both_cells AS (SELECT new_cell AS cell FROM changed UNION SELECT old_cell FROM changed),
{tree_traversal_sql("both_cells")}
SELECT idpol, if(old_cell IS NULL, 'new', 'moved') AS reason,
       old.prediction AS old_prediction, new.prediction AS new_prediction
FROM changed LEFT JOIN predicted AS old ON old.cell = old_cell
LEFT JOIN predicted AS new ON new.cell = new_cell
"""

REFRESHED_PORTFOLIO = f"""
WITH RECURSIVE {PARSED_LINES}, {LATEST_POLICIES_CTES},
delivered AS (
    SELECT *, [{CELL_COLUMNS_SQL}] AS cell FROM parsed WHERE reason IS NULL AND idpol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY idpol ORDER BY file_name DESC, line_no DESC) = 1),
portfolio AS MATERIALIZED (
    SELECT * FROM (
        SELECT 1 AS precedence, 'update' AS source, idpol, claimnb, exposure, cell FROM updated
        UNION ALL SELECT 2, 'delivery', idpol, claimnb, exposure, cell FROM delivered
        UNION ALL SELECT 3, 'stored', idpol, claimnb, exposure, cell FROM stored)
    QUALIFY row_number() OVER (PARTITION BY idpol ORDER BY precedence) = 1),
{tree_traversal_sql("portfolio")}
SELECT idpol, source, claimnb, exposure,
       coalesce(claimnb >= 0 AND exposure > 0 AND isfinite(exposure), false) AS is_usable,
       {STATUS_EXPR} AS status, prediction
FROM portfolio LEFT JOIN predicted USING (cell)
"""

PREDICTION_SPREAD = f"""
WITH RECURSIVE {REQUESTS_CTE}, {tree_traversal_sql("requests")},
spread AS (
    SELECT cell_no, round(stddev_pop(rate), 9) AS tree_std,
           list_sort(list(rate))[(count(*) + 19) // 20] AS low_rate,
           list_sort(list(rate))[(19 * count(*) + 19) // 20] AS high_rate
    FROM visits WHERE slot = -1 GROUP BY cell_no)
SELECT request_id, prediction, tree_std, low_rate, high_rate
FROM requests JOIN predicted USING (cell) JOIN spread USING (cell_no)
"""

TOP_RISKS = f"""
WITH RECURSIVE {ALL_POLICIES_CTE}, {tree_traversal_sql("all_policies")}
SELECT region,
       CAST(row_number() OVER (PARTITION BY region
                               ORDER BY round(exposure * prediction, 9) DESC, row_no) AS INTEGER)
           AS risk_rank,
       row_no, idpol, exposure * prediction AS expected_claims
FROM all_policies JOIN predicted USING (cell) WHERE exposure > 0 AND isfinite(exposure)
QUALIFY risk_rank <= 100
"""
