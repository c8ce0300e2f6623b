"""Equivalent DuckDB queries for the `ratewood.plans.training` results that need no fitting."""

from ratewood.plans.shared_sql import USABLE_CTE, tree_traversal_sql

REFRESHED_LEAF_RATES = f"""
WITH RECURSIVE {USABLE_CTE}, {tree_traversal_sql("usable")},
cells AS (
    SELECT cell_no, count(*) AS n, sum(exposure) AS w, sum(claimnb) AS claims
    FROM usable JOIN predicted USING (cell) GROUP BY cell_no),
reached AS (SELECT tree_no, node_no, n, w, claims FROM visits JOIN cells USING (cell_no))
SELECT tree_no, CAST(node_no AS INTEGER) AS node_no, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows,
       coalesce(sum(w), 0) AS exposure, rate AS old_rate,
       coalesce(sum(claims) / sum(w), rate) AS new_rate
FROM nodes LEFT JOIN reached USING (tree_no, node_no)
WHERE slot = -1 GROUP BY tree_no, node_no, rate
"""
