"""Prepare model input from stored policies: labels, weights, splits and encodings."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewood.jobs import build
from ratewood.models import validation, vectors
from ratewood.models.dummies import Dummies
from ratewood.models.encoder import index_levels
from ratewood.operators.cells import cell_totals, aggregate_by_level
from ratewood.operators.ordering import with_row_index
from ratewood.operators.prepare import (
    build_modelling_frame,
    validate_rows,
    filter_usable_rows,
)
from ratewood.operators.requests import deduplicate_requests
from ratewood.operators.splits import (
    TEST_FRACTION,
    HoldoutSplit,
    with_folds,
    with_positions_and_folds,
)
from ratewood.plans.dataset import Dataset
from ratewood.schema import (
    CATEGORICAL_FEATURES,
    DEFAULT_SEED,
    NUMERIC_FEATURES,
    RateSpec,
)
from ratewood.workspace import new_scratch_path

log = logging.getLogger(__name__)


def prepare_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policy schema's columns plus the label (claims per insured year)."""
    return build.prepare_data(spark, Dataset(spark, data_dir).location("policies"))


def select_features_label_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the nine features, the label and the weight for each usable policy."""
    validated = validate_rows(Dataset(spark, data_dir).policies())
    return build_modelling_frame(
        validated.rows, [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
    )


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a zero-based index to all stored rows, ordered by policy ID and then load order."""
    keys_df = Dataset(spark, data_dir).policies().select("row_no", "idpol")
    return with_row_index(keys_df, [F.asc_nulls_last("idpol"), "row_no"])


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the usable policies into reproducible random train and test sets of exact sizes."""
    split_df = HoldoutSplit(test_share, seed).mark(
        filter_usable_rows(Dataset(spark, data_dir).policies())
    )
    return split_df.selectExpr(
        "row_no", "idpol", "if(is_test, 'test', 'train') AS split"
    )


def grouped_train_test_split(
    spark: SparkSession,
    data_dir: str,
    group: str = "idpol",
    test_share: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split randomly by ``group`` (policy ID by default) so duplicates cannot leak across sets."""
    usable_df = filter_usable_rows(Dataset(spark, data_dir).policies())
    split_df = HoldoutSplit(test_share, seed).mark_groups(usable_df, group)
    return split_df.selectExpr(
        "row_no", "idpol", "if(is_test, 'test', 'train') AS split"
    )


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each usable policy a position and a cross-validation fold, in load order."""
    usable_df = filter_usable_rows(Dataset(spark, data_dir).policies())
    return with_positions_and_folds(usable_df.select("row_no"))


def fold_confined_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the categorical levels that occur in only one cross-validation fold."""
    folds_df = with_folds(filter_usable_rows(Dataset(spark, data_dir).policies()))
    return validation.find_single_fold_levels(folds_df)


def fit_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the encoder vocabulary on the usable policies, with a row count for each level."""
    cells_df = cell_totals(filter_usable_rows(Dataset(spark, data_dir).policies()))
    levels_df = aggregate_by_level(cells_df, CATEGORICAL_FEATURES, ["n_rows"])
    indexed_df = index_levels(levels_df, CATEGORICAL_FEATURES)
    return indexed_df.select("feature", "level", "level_no", "slot", "n_rows")


def one_hot_encode(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """One-hot encode requests for the production model; ``strict`` fails on unseen levels."""
    dataset = Dataset(spark, data_dir)
    encoder = dataset.model_in_service().encoder
    encoded_df = encoder.one_hot(
        deduplicate_requests(dataset.requests()), strict=strict
    )
    return encoded_df.select("request_id", *encoder.slot_columns, "n_unseen", "width")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable policy's non-zero feature vector entries, including numeric features."""
    usable_df = filter_usable_rows(Dataset(spark, data_dir).policies())
    assembled_df = vectors.assemble_vectors(
        usable_df, RateSpec(numeric=NUMERIC_FEATURES)
    )
    return vectors.explode_vector_entries(assembled_df, "row_no")


def dummy_encode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the policies with boolean dummy columns and return each row's true column names.

    The ``output`` path is logged. Read the wide table with `ratewood.models.dummies.read_dummies`.
    """
    policies_df = Dataset(spark, data_dir).policies()
    output = output or new_scratch_path(spark, "dummies")
    dummies = Dummies.fit(policies_df)
    dummies.write(policies_df, output)
    log.info("stored the dummy columns at %s", output)
    return dummies.true_names(policies_df)
