"""DuckDB SQL equivalents of the queries in `ratewood.plans.profiling`."""

from ratewood.plans.shared_sql import (
    CELL_COLUMNS_SQL,
    POLICY_COLUMNS_SQL,
    USABLE_CTE,
    USABLE_LEVELS_CTE,
)
from ratewood.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES, POLICY_COLUMNS

_VOLUME_AGGREGATES = """count(*) AS n_rows, CAST(sum(claimnb) AS BIGINT) AS claims, sum(exposure) AS exposure,
    sum(claimnb) / sum(exposure) AS frequency"""

BROKEN_RULES = """
WITH checked AS (
    SELECT row_no, [
        idpol IS NULL,
        count(idpol) OVER (PARTITION BY idpol) > 1,
        claimnb IS NULL OR claimnb < 0,
        exposure IS NULL OR NOT isfinite(exposure) OR exposure <= 0,
        bonusmalus < 50 OR bonusmalus > 230,
        area IS NULL OR vehbrand IS NULL OR vehgas IS NULL OR region IS NULL,
        vehpower IS NULL OR vehage IS NULL OR drivage IS NULL OR bonusmalus IS NULL
            OR density IS NULL OR NOT isfinite(density)] AS broken
    FROM policies),
rules(no, rule) AS (VALUES (1, 'idpol_null'), (2, 'idpol_repeated'), (3, 'claimnb_invalid'),
    (4, 'exposure_invalid'), (5, 'bonusmalus_range'), (6, 'category_null'), (7, 'numeric_missing'))
SELECT rule, count(row_no) FILTER (broken[no]) AS n_failed, count(row_no) AS n_checked,
       min(row_no) FILTER (broken[no]) AS first_row_no
FROM rules LEFT JOIN checked ON true GROUP BY rule
"""

REPEATED_KEYS = f"""
SELECT idpol, count(*) AS n_rows, count(DISTINCT ({POLICY_COLUMNS_SQL})) AS n_versions,
       min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM policies WHERE idpol IS NOT NULL GROUP BY idpol HAVING count(*) > 1
"""


def _column_profile_sql(column: str) -> str:
    is_categorical = column in CATEGORICAL_FEATURES
    value_expr = column if is_categorical else f"if(isfinite({column}), {column}, NULL)"
    return f"""
SELECT '{column}' AS column_name, count(*) - count(value) AS n_missing,
       count(DISTINCT value) AS n_distinct, min(number) AS min_value, max(number) AS max_value,
       avg(number) AS mean_value, stddev_samp(number) AS std_value
FROM (SELECT {value_expr} AS value, CAST({"NULL" if is_categorical else "value"} AS DOUBLE) AS number
      FROM policies)
"""


COLUMN_PROFILE = "UNION ALL".join(map(_column_profile_sql, POLICY_COLUMNS))

CELL_RATES = f"WITH {USABLE_CTE} SELECT {CELL_COLUMNS_SQL}, {_VOLUME_AGGREGATES} FROM usable GROUP BY ALL"

CREDIBILITY_RATES = f"""
WITH cells AS ({CELL_RATES}),
whole AS (SELECT sum(claims) / sum(exposure) AS mean, sum(exposure) AS total FROM cells),
prior AS (
    SELECT mean, (sum(exposure * (frequency - mean) ^ 2) - (count(*) - 1) * mean)
                 / sum(exposure * (1 - exposure / total)) AS variance, count(*) AS n_cells
    FROM cells, whole GROUP BY mean)
SELECT cells.*,
       if(n_cells > 1 AND variance > 0, exposure / (exposure + mean / variance), 0) AS credibility,
       mean + credibility * (frequency - mean) AS credible_frequency
FROM cells, prior
"""

ONE_WAY_FREQUENCY = f"""
WITH {USABLE_CTE}, {USABLE_LEVELS_CTE}
SELECT feature, level, {_VOLUME_AGGREGATES},
       frequency / (SELECT nullif(sum(claimnb), 0) / sum(exposure) FROM usable) AS relativity
FROM levels GROUP BY feature, level
"""

BAND_FREQUENCY = f"""
WITH {USABLE_CTE},
numbers AS (
    SELECT *, if(isfinite(raw), raw, NULL) AS value
    FROM (SELECT claimnb, exposure, unnest({list(NUMERIC_FEATURES)}) AS feature,
                 unnest([{", ".join(NUMERIC_FEATURES)}]) AS raw
          FROM usable)),
banded AS (
    SELECT *, if(value IS NULL, 0, 1 + 10 * (rank() OVER (own ORDER BY value NULLS LAST) - 1)
                                       // count(value) OVER own) AS band
    FROM numbers WINDOW own AS (PARTITION BY feature))
SELECT feature, CAST(band AS INTEGER) AS band, min(value) AS min_value, max(value) AS max_value,
       {_VOLUME_AGGREGATES}
FROM banded GROUP BY feature, band
"""

SPLIT_GAINS = f"""
WITH {USABLE_CTE}, {USABLE_LEVELS_CTE},
sides AS (
    SELECT feature, level, sum(exposure) AS w_in, sum(claimnb) / sum(exposure) AS rate_in,
           sum(sum(exposure)) OVER others AS w_out,
           sum(sum(claimnb)) OVER others / w_out AS rate_out
    FROM levels GROUP BY feature, level
    WINDOW others AS (PARTITION BY feature
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW))
SELECT feature, level, rate_in, rate_out,
       round(w_in * w_out / (w_in + w_out) * (rate_in - rate_out) ^ 2, 9) AS gain
FROM sides WHERE w_out IS NOT NULL
"""

FREQUENCY_BY_MONTH = """
WITH months AS (
    SELECT DISTINCT CAST(date_trunc('month', updated_at) AS DATE) AS month_start
    FROM policy_updates WHERE idpol IS NOT NULL),
as_of AS (
    SELECT *, claimnb >= 0 AND exposure > 0 AND isfinite(exposure) AS counts
    FROM months, (FROM policies UNION ALL BY NAME FROM policy_updates)
    WHERE idpol IS NOT NULL AND (updated_at IS NULL OR updated_at < month_start + INTERVAL 1 MONTH)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY month_start, idpol
        ORDER BY updated_at DESC NULLS LAST, update_id DESC, row_no DESC))
SELECT month_start, count(*) FILTER (counts) AS n_policies,
       CAST(coalesce(sum(claimnb) FILTER (counts), 0) AS BIGINT) AS claims,
       coalesce(sum(exposure) FILTER (counts), 0) AS exposure,
       sum(claimnb) FILTER (counts) / sum(exposure) FILTER (counts) AS frequency
FROM as_of GROUP BY month_start
"""
