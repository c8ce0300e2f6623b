"""DuckDB SQL equivalents of the queries in `ratewood.plans.evaluation`."""

from ratewood.plans.shared_sql import (
    FEATURES_SQL,
    FOLDS_CTE,
    USABLE_CTE,
    r2_scores_sql,
    tree_traversal_sql,
)

_SCORED_CTE = "scored AS (FROM folded JOIN predicted USING (cell))"
_ALL_MODELS_CTES = f"WITH RECURSIVE {USABLE_CTE}, {FOLDS_CTE}, {tree_traversal_sql('usable', 'true')}, {_SCORED_CTE}"
_PRODUCTION_MODEL_CTES = f"WITH RECURSIVE {USABLE_CTE}, {FOLDS_CTE}, {tree_traversal_sql('usable')}, {_SCORED_CTE}"

R2_BY_FOLD = f"""{_ALL_MODELS_CTES}
SELECT model_name, fold, coalesce(n_rows, 0) AS n_rows, coalesce(r2, 'nan') AS r2
FROM (SELECT model_name, unnest([0, 1, 2, 3, 4]) AS fold FROM saved_models)
LEFT JOIN {r2_scores_sql("scored", "model_name, fold", "1")} USING (model_name, fold)
"""

WEIGHTED_R2 = f"""{_ALL_MODELS_CTES}
SELECT model_name, coalesce(n_rows, 0) AS n_rows, coalesce(weight, 0) AS exposure,
       coalesce(r2, 'nan') AS weighted_r2
FROM saved_models LEFT JOIN {r2_scores_sql("scored", "model_name", "exposure")} USING (model_name)
"""


def _mean_deviance_sql(rate: str) -> str:
    expected = f"(greatest({rate}, 1e-9) * exposure)"
    log_term = f"if(claimnb = 0, 0, claimnb * ln(claimnb / {expected}))"
    return f"sum(2 * ({log_term} - claimnb + {expected})) / sum(exposure)"


POISSON_DEVIANCE = f"""{_ALL_MODELS_CTES}
SELECT model_name, count(*) AS n_rows, {_mean_deviance_sql("prediction")} AS mean_deviance,
       {_mean_deviance_sql("flat_rate")} AS flat_deviance,
       if(min(label) < max(label), 1 - mean_deviance / flat_deviance, NULL) AS explained
FROM (SELECT *, sum(claimnb) OVER own / sum(exposure) OVER own AS flat_rate
      FROM scored WINDOW own AS (PARTITION BY model_name))
GROUP BY model_name
"""


def _gini_sql(rate: str) -> str:
    return f"""(
    SELECT model_name, CAST(sum(n) AS BIGINT) AS n_rows,
           round(1 - sum(w * (2 * reached - claims)) / sum(w) / sum(claims), 9) AS gini
    FROM (SELECT model_name, count(*) AS n, sum(exposure) AS w, sum(claimnb) AS claims,
                 sum(sum(claimnb)) OVER (PARTITION BY model_name ORDER BY round({rate}, 9))
                     AS reached
          FROM scored GROUP BY model_name, round({rate}, 9))
    GROUP BY model_name HAVING sum(claims) > 0)"""


GINI_INDEX = f"""{_ALL_MODELS_CTES}
SELECT model_name, own.n_rows, own.gini, best.gini AS best_gini
FROM {_gini_sql("prediction")} AS own JOIN {_gini_sql("label")} AS best USING (model_name)
"""

FOREST_SIZE_CURVE = f"""{_ALL_MODELS_CTES},
cuts AS (
    SELECT model_name, size, stop FROM saved_models,
         (VALUES (100), (200), (300)) AS sizes(size), (VALUES (3), (6), (9), (12)) AS stops(stop)
    WHERE size <= n_trees AND stop <= max_depth),
ranked AS (
    SELECT model_name, tree_no, rank() OVER (PARTITION BY model_name ORDER BY tree_no) AS place
    FROM model_trees),
cut_cells AS (
    SELECT cell_no, size, stop, avg(rate) AS prediction
    FROM visits JOIN ranked USING (model_name, tree_no) JOIN cuts USING (model_name)
    WHERE place <= size AND (depth = stop OR depth < stop AND slot = -1) GROUP BY ALL),
cut_rows AS (FROM (SELECT * EXCLUDE (prediction) FROM scored) JOIN cut_cells USING (cell_no))
SELECT model_name, size AS n_trees, stop AS max_depth, coalesce(r2, 'nan') AS weighted_r2
FROM cuts LEFT JOIN {r2_scores_sql("cut_rows", "model_name, size, stop", "exposure")}
USING (model_name, size, stop)
"""

ACTUAL_VS_EXPECTED = f"""{_PRODUCTION_MODEL_CTES}
SELECT feature, cell[feature_no] AS level, count(*) AS n_rows, sum(exposure) AS exposure,
       CAST(sum(claimnb) AS BIGINT) AS actual_claims, sum(prediction * exposure) AS expected_claims,
       actual_claims / nullif(expected_claims, 0) AS ratio
FROM scored, {FEATURES_SQL} GROUP BY feature, level
"""

LIFT_TABLE = f"""{_PRODUCTION_MODEL_CTES},
placed AS (
    SELECT *, coalesce(sum(exposure) OVER (ORDER BY round(prediction, 9)
                                           GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
              / sum(exposure) OVER () AS share_below
    FROM scored)
SELECT CAST(least(10, 1 + floor(round(10 * share_below, 9))) AS INTEGER) AS band,
       count(*) AS n_rows, sum(exposure) AS exposure, CAST(sum(claimnb) AS BIGINT) AS claims,
       sum(claimnb) / sum(exposure) AS actual_frequency,
       sum(prediction * exposure) / sum(exposure) AS predicted_frequency
FROM placed GROUP BY band
"""

CLAIM_COUNT_FIT = f"""{_PRODUCTION_MODEL_CTES},
chances AS (
    SELECT claimnb, prediction * exposure AS mean,
           [exp(-mean) * mean ^ k / factorial(k) FOR k IN [0, 1, 2, 3]] AS of_few
    FROM scored)
SELECT n_claims, count(*) FILTER (claimnb >= 0 AND least(claimnb, 4) = n_claims) AS actual_rows,
       coalesce(sum(coalesce(of_few[n_claims + 1], 1 - list_sum(of_few))), 0) AS expected_rows
FROM unnest([0, 1, 2, 3, 4]) AS counts(n_claims) LEFT JOIN chances ON true GROUP BY n_claims
"""

VERSION_COMPARISON = f"""{_ALL_MODELS_CTES}
SELECT CAST(if(old.prediction = 0, 20,
               least(20, floor(round(10 * new.prediction / old.prediction, 9))))
            AS INTEGER) AS band,
       count(*) AS n_rows, sum(exposure) AS exposure, CAST(sum(claimnb) AS BIGINT) AS actual_claims,
       sum(old.prediction * exposure) AS old_expected,
       sum(new.prediction * exposure) AS new_expected
FROM usable JOIN predicted AS old USING (cell) JOIN predicted AS new USING (cell)
WHERE old.model_name = 'freq_v2' AND new.model_name = 'freq_v3' GROUP BY band
"""
