"""Policy versioning: deduplicate and upsert records to get the current version of each policy.

Any update is newer than any stored row. Updates are ordered by ``updated_at``, then
``update_id``, and stored rows by ``row_no``. Arrival order and redeliveries do not affect results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewood.operators.joins import broadcast_materialised_if_small
from ratewood.operators.ordering import get_latest_per_key
from ratewood.schema import POLICY_COLUMNS
from ratewood.workspace import checkpoint

UPDATE_ORDER = ("updated_at", "update_id")
VERSION_ORDER = (*UPDATE_ORDER, "row_no")
CURRENT_COLUMNS = (*POLICY_COLUMNS, "origin", *UPDATE_ORDER)


def union_versions(policies_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Union stored rows and updates, filling each side's missing ordering columns with null."""
    return policies_df.unionByName(updates_df, allowMissingColumns=True)


def filter_non_null_keys(versions_df: DataFrame) -> DataFrame:
    return versions_df.filter("idpol IS NOT NULL")


def filter_null_keys(versions_df: DataFrame) -> DataFrame:
    """Return the rows with a null policy ID, which cannot be merged."""
    return versions_df.filter("idpol IS NULL")


def deduplicate_policies(policies_df: DataFrame) -> DataFrame:
    """Return the latest stored row per policy, like `get_current_policies` with no updates."""
    return get_latest_per_key(
        filter_non_null_keys(policies_df), "idpol", ["row_no"]
    ).selectExpr(
        "* EXCEPT (row_no)",
        "'kept' AS origin",
        "CAST(NULL AS TIMESTAMP_NTZ) AS updated_at",
        "CAST(NULL AS BIGINT) AS update_id",
    )


def get_current_policies(policies_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the latest version of each policy, using one shuffle of the input columns.

    ``origin`` is ``kept`` if the policy has no updates, ``updated`` if it has both a stored row
    and updates, and ``inserted`` if it has only updates.
    """
    versions_df = filter_non_null_keys(union_versions(policies_df, updates_df))
    latest_df = get_latest_per_key(
        versions_df, "idpol", VERSION_ORDER, F.count("row_no").alias("n_stored")
    )
    origin_expr = "if(update_id IS NULL, 'kept', if(n_stored > 0, 'updated', 'inserted')) AS origin"
    return latest_df.selectExpr(
        *policies_df.drop("row_no").columns, origin_expr, *UPDATE_ORDER
    )


def get_effective_updates(current_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the updates that replace or insert a row in ``current_df`` (one row per policy).

    The struct ``old`` holds the replaced row, if any. As long as the updated keys can be
    broadcast, ``current_df`` is only scanned, not shuffled.
    """
    latest_df = checkpoint(
        get_latest_per_key(filter_non_null_keys(updates_df), "idpol", UPDATE_ORDER)
    )
    matched_df = current_df.join(_select_join_keys(latest_df), "idpol", "left_semi")
    joined_df = latest_df.join(
        matched_df.selectExpr("idpol", "struct(*) AS old"), "idpol", "left"
    )
    is_newer = F.struct(*UPDATE_ORDER) > F.struct(
        *(f"old.{name}" for name in UPDATE_ORDER)
    )
    return checkpoint(joined_df.filter(is_newer))


def to_current_rows(effective_updates_df: DataFrame) -> DataFrame:
    """Project the output of `get_effective_updates` to `CURRENT_COLUMNS`.

    A policy that never had a stored row keeps the origin ``inserted``.
    """
    origin = F.expr("if(old IS NULL OR old.origin = 'inserted', 'inserted', 'updated')")
    return effective_updates_df.withColumn("origin", origin).select(*CURRENT_COLUMNS)


def upsert_rows(current_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert the materialised ``updates_df`` into ``current_df`` by policy ID."""
    return current_df.join(
        _select_join_keys(updates_df), "idpol", "left_anti"
    ).unionByName(updates_df)


def _select_join_keys(materialised_df: DataFrame) -> DataFrame:
    return broadcast_materialised_if_small(materialised_df.select("idpol"))


def changed_column_names(columns: Sequence[str], struct_name: str) -> Column:
    """Return the comma-separated names of columns that differ from their ``struct_name`` field."""
    name_exprs = ", ".join(
        f"if({name} <=> {struct_name}.{name}, NULL, '{name}')" for name in columns
    )
    return F.expr(f"concat_ws(',', {name_exprs})")
