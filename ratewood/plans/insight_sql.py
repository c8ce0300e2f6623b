"""DuckDB SQL equivalents of the queries in `ratewood.plans.insight`."""

from ratewood.plans.scoring_sql import ALL_POLICIES_CTE
from ratewood.plans.shared_sql import (
    FEATURES_SQL,
    REQUESTS_CTE,
    USABLE_CTE,
    VOCABULARY_CTE,
    tree_traversal_sql,
)
from ratewood.schema import CATEGORICAL_FEATURES

_ALL_CELLS_CTE = f"""every_cell AS (
    SELECT [a, b, g, r] AS cell
    FROM saved_models, unnest(area_levels) AS _a(a), unnest(vehbrand_levels) AS _b(b),
         unnest(vehgas_levels) AS _g(g), unnest(region_levels) AS _r(r)
    WHERE model_name = 'freq_v3'),
{tree_traversal_sql("every_cell")}"""

_COALITIONS_CTE = """sides AS (
    SELECT *, [cell[i] FOR i IN [1, 2, 3, 4] IF coalition >> (i - 1) & 1 = 1] AS inside,
           [cell[i] FOR i IN [1, 2, 3, 4] IF coalition >> (i - 1) & 1 = 0] AS outside
    FROM predicted, range(16) AS coalitions(coalition))"""

_SWAPPED_CELL_EXPR = "[if(i = feature_no, level, own.cell[i]) FOR i IN [1, 2, 3, 4]]"


def _shapley_effect_sql(bitmask: int, feature: str) -> str:
    n_others = f"CAST(bit_count(coalition & ~{bitmask}) AS INTEGER)"
    weight = f"factorial({n_others}) * factorial(3 - {n_others}) / 24"
    return f"round(sum(if(coalition & {bitmask} > 0, 1, -1) * {weight} * value), 9) AS {feature}_effect"


SHAPLEY_EFFECTS = f"""
WITH RECURSIVE {REQUESTS_CTE}, {ALL_POLICIES_CTE}, {_ALL_CELLS_CTE}, {_COALITIONS_CTE},
background AS (
    SELECT coalition, outside, count(*) AS n
    FROM all_policies JOIN sides USING (cell) GROUP BY ALL),
game AS (
    SELECT coalition, inside, sum(n * prediction) / sum(n) AS value
    FROM sides JOIN background USING (coalition, outside) GROUP BY ALL)
SELECT request_id, any_value(value) FILTER (coalition = 0) AS base_rate,
       {", ".join(_shapley_effect_sql(1 << i, name) for i, name in enumerate(CATEGORICAL_FEATURES))},
       any_value(prediction) AS prediction
FROM requests JOIN sides USING (cell) JOIN game USING (coalition, inside) GROUP BY request_id
"""

PARTIAL_DEPENDENCE = f"""
WITH RECURSIVE {ALL_POLICIES_CTE}, {_ALL_CELLS_CTE},
own AS (
    SELECT cell, sum(exposure) AS w, any_value(prediction) AS unchanged
    FROM all_policies JOIN predicted USING (cell)
    WHERE exposure > 0 AND isfinite(exposure) GROUP BY cell),
swapped AS (
    SELECT feature, level, w, unchanged, {_SWAPPED_CELL_EXPR} AS cell
    FROM own, vocabulary WHERE model_name = 'freq_v3')
SELECT feature, level, sum(w * prediction) / sum(w) AS mean_prediction,
       sum(w * prediction) / nullif(sum(w * unchanged), 0) AS relativity
FROM swapped JOIN predicted USING (cell) GROUP BY feature, level
"""

FEATURE_INTERACTIONS = f"""
WITH RECURSIVE {ALL_POLICIES_CTE}, {_ALL_CELLS_CTE}, {_COALITIONS_CTE},
own AS (
    SELECT cell_no, coalition, inside, outside, sum(exposure) AS w
    FROM all_policies JOIN sides USING (cell)
    WHERE exposure > 0 AND isfinite(exposure) GROUP BY ALL),
game AS (
    SELECT coalition, inside, sum(w * prediction) / sum(w) AS value
    FROM sides JOIN (SELECT coalition, outside, sum(w) AS w FROM own GROUP BY ALL)
    USING (coalition, outside) GROUP BY ALL),
centred AS (
    SELECT cell_no, coalition, w, value - sum(w * value) OVER whole / sum(w) OVER whole AS effect
    FROM own JOIN game USING (coalition, inside) WINDOW whole AS (PARTITION BY coalition)),
singles AS (SELECT feature, 1 << (feature_no - 1) AS bit FROM {FEATURES_SQL})
SELECT one.feature, other.feature AS other_feature,
       coalesce(round(sum(ab.w * ab.effect ^ 2) / sum(ab.w), 9), 0) AS joint_variance,
       if(joint_variance > 0, round(sum(ab.w * (ab.effect - a.effect - b.effect) ^ 2)
                                    / sum(ab.w * ab.effect ^ 2), 9), NULL) AS h_squared
FROM singles AS one JOIN singles AS other ON one.bit < other.bit
LEFT JOIN centred AS ab ON ab.coalition = one.bit + other.bit
LEFT JOIN centred AS a ON a.coalition = one.bit AND a.cell_no = ab.cell_no
LEFT JOIN centred AS b ON b.coalition = other.bit AND b.cell_no = ab.cell_no
GROUP BY one.feature, other.feature
"""

PERMUTATION_IMPORTANCE = f"""
WITH RECURSIVE {USABLE_CTE}, {_ALL_CELLS_CTE},
own AS (
    SELECT *, sum(claimnb) OVER () / sum(exposure) OVER () AS centre
    FROM usable JOIN predicted USING (cell)),
donors AS (
    SELECT feature_no, cell[feature_no] AS level, count(*) / (SELECT count(*) FROM own) AS chance
    FROM own, {FEATURES_SQL} GROUP BY feature_no, level),
swapped AS (SELECT feature_no, chance, exposure, label, {_SWAPPED_CELL_EXPR} AS cell FROM own, donors),
shuffled AS (
    SELECT feature_no, fsum(chance * exposure * (label - prediction) ^ 2) AS shuffled_error
    FROM swapped JOIN predicted USING (cell) GROUP BY feature_no),
base AS (
    SELECT sum(exposure * (label - prediction) ^ 2) AS error,
           if(min(label) < max(label), sum(exposure * (label - centre) ^ 2), NULL) AS spread
    FROM own)
SELECT feature, round(1 - error / spread, 9) AS base_r2,
       round((shuffled_error - error) / spread, 9) AS importance
FROM base CROSS JOIN {FEATURES_SQL} LEFT JOIN shuffled USING (feature_no)
"""

UNSEEN_LEVELS = f"""
WITH {REQUESTS_CTE}, {VOCABULARY_CTE},
requested AS (
    SELECT saved_models.model_name, feature, cell[feature_no] AS level, count(*) AS n_requests,
           CAST(min(received_at) AS DATE) AS first_day, CAST(max(received_at) AS DATE) AS last_day
    FROM requests, saved_models, {FEATURES_SQL} GROUP BY ALL)
SELECT * FROM requested AS r ANTI JOIN vocabulary AS v
ON r.model_name = v.model_name AND r.feature = v.feature AND r.level IS NOT DISTINCT FROM v.level
"""

REQUEST_DRIFT = f"""
WITH {REQUESTS_CTE}, {ALL_POLICIES_CTE},
dated AS (
    SELECT CAST(date_trunc('month', requested_at) AS DATE) AS month_start, cell
    FROM requests WHERE requested_at IS NOT NULL),
side_by_side AS (
    SELECT month_start, cell, 1 AS requested, 0 AS kept FROM dated
    UNION ALL
    SELECT month_start, cell, 0, 1 FROM (SELECT DISTINCT month_start FROM dated), all_policies),
shares AS (
    SELECT month_start, feature, sum(requested) AS n, sum(kept) AS n_kept,
           greatest(n / sum(n) OVER own, 0.0001) AS a,
           greatest(n_kept / nullif(sum(n_kept) OVER own, 0), 0.0001) AS b
    FROM side_by_side, {FEATURES_SQL} GROUP BY month_start, feature, cell[feature_no]
    WINDOW own AS (PARTITION BY month_start, feature))
SELECT month_start, feature, CAST(sum(n) AS BIGINT) AS n_requests,
       count(*) FILTER (n_kept = 0) AS n_new_levels, sum((a - b) * ln(a / b)) AS psi
FROM shares GROUP BY month_start, feature
"""
