"""Common table expressions and SQL fragments shared by the DuckDB queries."""

CELL_COLUMNS_SQL = "area, vehbrand, vehgas, region"
POLICY_COLUMNS_SQL = (
    "idpol, claimnb, exposure, area, vehpower, vehage, drivage, bonusmalus, vehbrand, vehgas, "
    "density, region"
)
FEATURES_SQL = """(VALUES (1, 'area'), (2, 'vehbrand'), (3, 'vehgas'), (4, 'region'))
    AS features(feature_no, feature)"""

USABLE_CTE = f"""usable AS (
    SELECT *, [{CELL_COLUMNS_SQL}] AS cell, claimnb / exposure AS label
    FROM policies WHERE claimnb >= 0 AND exposure > 0 AND isfinite(exposure))"""

USABLE_LEVELS_CTE = (
    f"levels AS (SELECT *, cell[feature_no] AS level FROM usable, {FEATURES_SQL})"
)

FOLDS_CTE = """folded AS (
    SELECT *, CAST(ntile(5) OVER (ORDER BY row_no) - 1 AS INTEGER) AS fold FROM usable)"""

REQUESTS_CTE = f"requests AS (SELECT DISTINCT *, [{CELL_COLUMNS_SQL}] AS cell FROM scoring_requests)"

VOCABULARY_CTE = f"""vocabulary AS (
    SELECT model_name, feature_no, feature, level,
           CAST(row_number() OVER (PARTITION BY model_name ORDER BY feature_no, place) - 1
                AS INTEGER) AS slot
    FROM (SELECT *, unnest(own) AS level, generate_subscripts(own, 1) AS place
          FROM (SELECT model_name, feature_no, feature,
                       [area_levels, vehbrand_levels, vehgas_levels, region_levels][feature_no]
                           AS own
                FROM saved_models, {FEATURES_SQL})))"""

LATEST_POLICIES_CTES = f"""
stored AS (
    SELECT *, [{CELL_COLUMNS_SQL}] AS cell FROM policies WHERE idpol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY idpol ORDER BY row_no DESC) = 1),
updated AS (
    SELECT *, [{CELL_COLUMNS_SQL}] AS cell FROM policy_updates WHERE idpol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY idpol ORDER BY updated_at DESC, update_id DESC) = 1),
merged AS (
    SELECT {POLICY_COLUMNS_SQL}, if(idpol IN (SELECT idpol FROM stored), 'updated', 'inserted') AS origin,
           update_id
    FROM updated
    UNION ALL
    SELECT {POLICY_COLUMNS_SQL}, 'kept', NULL FROM stored ANTI JOIN updated USING (idpol))"""


def tree_traversal_sql(
    source: str, model_filter: str = "model_name = 'freq_v3'"
) -> str:
    """Return CTEs that score each ``cell`` in ``source`` with the models matching ``model_filter``.

    Requires ``WITH RECURSIVE``. ``visits`` holds every tree node traversed, ``lenient`` holds all
    predictions, and ``predicted`` holds only the predictions for cells with no unseen levels.
    """
    return f"""{VOCABULARY_CTE},
nodes AS (
    SELECT model_name, tree_no, generate_subscripts(nodes, 1) - 1 AS node_no,
           unnest(nodes, recursive := true)
    FROM model_trees WHERE {model_filter}),
encoded AS MATERIALIZED (
    SELECT row_number() OVER () AS cell_no, model_name, cell,
           list(slot ORDER BY feature_no) AS slots, CAST(4 - count(slot) AS INTEGER) AS n_unseen
    FROM (SELECT wanted.*, slot
          FROM (SELECT cell, model_name, feature_no
                FROM (SELECT DISTINCT cell FROM {source}), saved_models, {FEATURES_SQL}
                WHERE {model_filter}) AS wanted
          LEFT JOIN vocabulary AS known
            ON known.model_name = wanted.model_name AND known.feature_no = wanted.feature_no
           AND known.level IS NOT DISTINCT FROM wanted.cell[wanted.feature_no])
    GROUP BY model_name, cell),
visits AS (
    SELECT cell_no, slots, 0 AS depth, nodes.*
    FROM encoded JOIN nodes ON nodes.model_name = encoded.model_name AND node_no = 0
    UNION ALL
    SELECT cell_no, slots, depth + 1, child.*
    FROM visits AS parent JOIN nodes AS child
      ON child.model_name = parent.model_name AND child.tree_no = parent.tree_no
     AND child.node_no = if(list_contains(slots, parent.slot), parent.on_child, parent.off_child)),
lenient AS (
    SELECT * FROM encoded
    JOIN (SELECT cell_no, avg(rate) AS prediction FROM visits WHERE slot = -1 GROUP BY cell_no)
    USING (cell_no)),
predicted AS (SELECT cell_no, model_name, cell, prediction FROM lenient WHERE n_unseen = 0)"""


def r2_scores_sql(source: str, group_keys: str, weight: str) -> str:
    """Return a subquery of ``n_rows``, ``weight`` and ``r2`` per group.

    ``source`` must have ``label`` and ``prediction`` columns.
    """
    return f"""(
    SELECT {group_keys}, count(*) AS n_rows, sum({weight}) AS weight,
           CASE WHEN count(*) < 2 THEN CAST('nan' AS DOUBLE)
                WHEN min(label) = max(label) THEN if(bool_and(label = prediction), 1, 0)
                ELSE 1 - sum({weight} * (label - prediction) ^ 2)
                       / sum({weight} * (label - centre) ^ 2) END AS r2
    FROM (SELECT *, sum({weight} * label) OVER own / sum({weight}) OVER own AS centre
          FROM {source} WINDOW own AS (PARTITION BY {group_keys}))
    GROUP BY {group_keys})"""
