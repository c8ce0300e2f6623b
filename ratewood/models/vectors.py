"""Features as MLlib vectors, for use outside the forest."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    Imputer,
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewood.functions.values import finite_or_null
from ratewood.schema import MOTOR_SPEC, RateSpec


def build_vector_encoder(spec: RateSpec = MOTOR_SPEC) -> Pipeline:
    """Build a pipeline that adds ``features``: one-hot encoded levels, then numeric features.

    Only built-in MLlib stages are used. Slots are ordered as in `ratewood.models.encoder`. No
    level is dropped, unseen levels encode as all zeros, and missing numeric values become NaN.
    """
    key_columns, index_columns, one_hot_columns = (
        [f"_{name}_{suffix}" for name in spec.categorical]
        for suffix in ("key", "index", "block")
    )
    # MLlib rejects null and empty levels. A prefix allows both, keeps the order and puts null last.
    key_exprs = ", ".join(
        f"coalesce(concat('0', {name}), '1') AS {key}"
        for name, key in zip(spec.categorical, key_columns, strict=True)
    )
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {key_exprs} FROM __THIS__"),
            StringIndexer(
                inputCols=key_columns,
                outputCols=index_columns,
                stringOrderType="alphabetAsc",
                handleInvalid="keep",
            ),
            # dropLast only drops the index reserved for unseen levels.
            OneHotEncoder(
                inputCols=index_columns, outputCols=one_hot_columns, dropLast=True
            ),
            VectorAssembler(
                inputCols=[*one_hot_columns, *spec.numeric],
                outputCol="features",
                handleInvalid="keep",
            ),
        ]
    )


def build_mean_imputer(features: Sequence[str]) -> Pipeline:
    """Build a pipeline that adds ``features``, imputing missing values with the training mean."""
    imputed_columns = [f"_{name}_filled" for name in features]
    # Cast to double: Imputer keeps the input type and would round the mean of an integer column.
    cast_exprs = ", ".join(
        f"double({old}) AS {new}"
        for old, new in zip(features, imputed_columns, strict=True)
    )
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {cast_exprs} FROM __THIS__"),
            Imputer(inputCols=imputed_columns, outputCols=imputed_columns),
            VectorAssembler(inputCols=imputed_columns, outputCol="features"),
        ]
    )


def get_encoder_levels(encoder: PipelineModel) -> list[list[str | None]]:
    """Return each feature's levels, in slot order, from a fitted `build_vector_encoder` model."""
    keys_by_feature = encoder.stages[1].labelsArray
    return [
        [key[1:] if key[0] == "0" else None for key in keys] for keys in keys_by_feature
    ]


def assemble_vectors(df: DataFrame, spec: RateSpec = MOTOR_SPEC) -> DataFrame:
    """Add a ``features`` vector column, fitting the encoder on ``df`` itself."""
    if df.isEmpty():
        return df.withColumn("features", F.lit(None).cast(VectorUDT()))
    return (
        build_vector_encoder(spec).fit(df).transform(df).select(*df.columns, "features")
    )


def explode_vector_entries(df: DataFrame, key: str) -> DataFrame:
    """Explode ``features`` into one row per non-zero entry; a non-finite ``slot_value`` is null."""
    entries_df = df.select(key, F.unwrap_udt("features").alias("vector")).selectExpr(
        "*", "posexplode(vector.values) AS (place, entry)"
    )
    return entries_df.filter("entry != 0").select(
        key,
        F.expr("coalesce(vector.indices[place], place) AS slot"),
        finite_or_null("entry").alias("slot_value"),
        F.expr("coalesce(vector.size, size(vector.values)) AS width"),
    )
