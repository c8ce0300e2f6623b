"""DuckDB SQL equivalents of the queries in `ratewood.plans.preparation`."""

from ratewood.plans.shared_sql import (
    CELL_COLUMNS_SQL,
    FEATURES_SQL,
    FOLDS_CTE,
    POLICY_COLUMNS_SQL,
    REQUESTS_CTE,
    USABLE_CTE,
    USABLE_LEVELS_CTE,
    VOCABULARY_CTE,
)
from ratewood.schema import CATEGORICAL_FEATURES


def _pivot_features_sql(value_column: str) -> str:
    return ", ".join(
        f"any_value({value_column}) FILTER (feature = '{feature}') AS {feature}_{value_column}"
        for feature in CATEGORICAL_FEATURES
    )


LABELLED_POLICIES = f"""
SELECT {POLICY_COLUMNS_SQL}, if(isfinite(exposure) AND exposure <> 0, claimnb / exposure, NULL) AS claim_freq
FROM policies
"""

MODELLING_FRAME = f"""
WITH {USABLE_CTE}
SELECT row_no, vehpower, vehage, drivage, bonusmalus, density, {CELL_COLUMNS_SQL}, label, exposure AS weight
FROM usable
"""

ROW_INDEX = """
SELECT row_no, idpol, row_number() OVER (ORDER BY idpol NULLS LAST, row_no) - 1 AS row_index
FROM policies
"""

FOLD_ASSIGNMENT = f"""
WITH {USABLE_CTE}, {FOLDS_CTE}
SELECT row_no, row_number() OVER (ORDER BY row_no) - 1 AS train_position, fold FROM folded
"""

FOLD_CONFINED_LEVELS = f"""
WITH {USABLE_CTE}, {FOLDS_CTE}
SELECT feature, cell[feature_no] AS level, min(fold) AS fold, count(*) AS n_rows
FROM folded, {FEATURES_SQL} GROUP BY feature, level HAVING count(DISTINCT fold) = 1
"""

_FITTED_VOCABULARY_CTES = f"""{USABLE_CTE}, {USABLE_LEVELS_CTE},
fitted AS (
    SELECT feature, level,
           CAST(row_number() OVER (PARTITION BY feature ORDER BY level NULLS LAST) - 1 AS INTEGER)
               AS level_no,
           CAST(row_number() OVER (ORDER BY feature_no, level NULLS LAST) - 1 AS INTEGER) AS slot,
           count(*) AS n_rows
    FROM levels GROUP BY feature_no, feature, level)"""

FITTED_VOCABULARY = f"WITH {_FITTED_VOCABULARY_CTES} SELECT * FROM fitted"

REQUEST_SLOTS = f"""
WITH {REQUESTS_CTE}, {VOCABULARY_CTE}, known AS (FROM vocabulary WHERE model_name = 'freq_v3')
SELECT request_id, {_pivot_features_sql("slot")}, CAST(4 - count(slot) AS INTEGER) AS n_unseen,
       (SELECT CAST(count(*) AS INTEGER) FROM known) AS width
FROM requests LEFT JOIN known ON level IS NOT DISTINCT FROM cell[feature_no]
GROUP BY request_id
"""

VECTOR_ENTRIES = f"""
WITH {_FITTED_VOCABULARY_CTES},
entries AS (
    SELECT row_no, slot, CAST(1 AS DOUBLE) AS entry
    FROM levels JOIN fitted
      ON levels.feature = fitted.feature AND levels.level IS NOT DISTINCT FROM fitted.level
    UNION ALL
    SELECT row_no, (SELECT count(*) FROM fitted) + unnest(range(5)),
           unnest([vehpower, vehage, drivage, bonusmalus, density])
    FROM usable)
SELECT row_no, CAST(slot AS INTEGER) AS slot, if(isfinite(entry), entry, NULL) AS slot_value,
       (SELECT CAST(count(*) + 5 AS INTEGER) FROM fitted) AS width
FROM entries WHERE entry IS DISTINCT FROM 0
"""

TRUE_DUMMIES = f"""
WITH levels AS (SELECT row_no, feature, [{CELL_COLUMNS_SQL}][feature_no] AS level FROM policies, {FEATURES_SQL}),
dummies AS (
    SELECT feature, level, feature || '_' || level AS dummy
    FROM (SELECT DISTINCT feature, level FROM levels)
    QUALIFY level > min(level) OVER (PARTITION BY feature))
SELECT row_no, {_pivot_features_sql("dummy")}, (SELECT CAST(count(*) AS INTEGER) FROM dummies) AS n_dummies
FROM levels LEFT JOIN dummies USING (feature, level) GROUP BY row_no
"""
