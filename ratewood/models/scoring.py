"""Score rows, requests and messages. A record that cannot be scored does not fail the batch."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewood.functions.values import literal_array, quoted
from ratewood.models.encoder import UNSEEN_SLOT, slot_column
from ratewood.models.rate_model import RateModel
from ratewood.operators import joins
from ratewood.operators.prepare import has_exposure, require_columns
from ratewood.schema import RECORD_KEYS
from ratewood.sources.messages import UNREADABLE_RECORD_NO, parse_records

_STATUS_EXPR = "if(prediction IS NULL, 'unseen_level', 'ok')"


def score(df: DataFrame, model: RateModel) -> DataFrame:
    """Add ``status`` (``ok`` or ``unseen_level``) and the ``prediction`` in claims per year."""
    scored_df = model.predict(df, "null")
    return scored_df.selectExpr(
        *map(quoted, df.columns), f"{_STATUS_EXPR} AS status", "prediction"
    )


def score_allowing_unseen(df: DataFrame, model: RateModel) -> DataFrame:
    """Add ``n_unseen`` and a ``prediction`` that treats unseen levels as all-zero indicators."""
    scored_df = model.predict_encoded(model.encoder.encode(df))
    n_unseen = model.encoder.n_unseen().alias("n_unseen")
    return scored_df.select(*map(quoted, df.columns), n_unseen, "prediction")


def expected_claims() -> Column:
    """Return prediction * exposure; null without a prediction or a finite, positive exposure."""
    return F.when(has_exposure(), F.expr("prediction * exposure"))


def get_used_features(models: Iterable[RateModel]) -> list[str]:
    """Return the distinct features used by any of the models."""
    return list(
        dict.fromkeys(name for model in models for name in model.encoder.features)
    )


def predict_as_array(df: DataFrame, models: Mapping[str, RateModel]) -> DataFrame:
    """Add a ``predictions`` array in model order, with null elements for unseen levels."""
    prediction_cols = [f"_prediction_{index}" for index in range(len(models))]
    for col_name, model in zip(prediction_cols, models.values(), strict=True):
        df = model.predict(df, "null", col_name)
    return df.withColumn(
        "predictions", F.array(*prediction_cols).cast("array<double>")
    ).drop(*prediction_cols)


def predict_per_model(df: DataFrame, models: Mapping[str, RateModel]) -> DataFrame:
    """Explode each row into one per model that can score it.

    Adds the ``model_name`` and ``prediction`` columns.
    """
    exploded_df = predict_as_array(df, models).selectExpr(
        *map(quoted, df.columns), "posexplode(predictions) AS (_model_no, prediction)"
    )
    model_name = literal_array(models, "string")[F.col("_model_no")]
    return (
        exploded_df.filter("prediction IS NOT NULL")
        .withColumn("model_name", model_name)
        .drop("_model_no")
    )


def score_by_model(
    df: DataFrame, models: Mapping[str, RateModel], model_col: str = "model_name"
) -> DataFrame:
    """Apply `score` to each row using the model named in ``model_col``.

    Rows without an exact name match get status ``missing_model``. Tariffs that fit in one
    broadcast are unioned and looked up in a single join.
    """
    broadcast_names = _select_broadcast_models(models)
    if broadcast_names:
        tariffs = (
            models[name].card.tariff().withColumn(model_col, F.lit(name))
            for name in broadcast_names
        )
        lookup_df = F.broadcast(reduce(DataFrame.union, tariffs))
        join_keys = lookup_df.drop("prediction").columns
        require_columns(df, join_keys)
        scored_df = joins.join_null_safe(df, lookup_df, join_keys)
    else:
        scored_df = df.withColumn("prediction", F.lit(None).cast("double"))
    for name in sorted(models.keys() - broadcast_names):
        prediction = F.when(F.col(model_col) == name, F.col("_own")).otherwise(
            F.col("prediction")
        )
        scored_df = (
            models[name]
            .predict(scored_df, "null", "_own")
            .withColumn("prediction", prediction)
        )
    status = F.when(F.col(model_col).isin(*models), F.expr(_STATUS_EXPR)).otherwise(
        "missing_model"
    )
    return scored_df.select(
        *map(quoted, df.columns), status.alias("status"), "prediction"
    )


def _select_broadcast_models(models: Mapping[str, RateModel]) -> list[str]:
    """Select models with identical features, smallest tariff first, up to the broadcast limit."""
    names, n_bytes = [], 0
    for name, model in sorted(models.items(), key=lambda item: item[1].tariff_bytes):
        has_same_features = (
            not names or model.encoder.features == models[names[0]].encoder.features
        )
        if has_same_features and n_bytes + model.tariff_bytes <= joins.BROADCAST_BYTES:
            names.append(name)
            n_bytes += model.tariff_bytes
    return names


def model_name_as_of(saved_times: Mapping[str, datetime], as_of: Column) -> Column:
    """Return the name of the latest model saved at or before ``as_of``, or null if there is none.

    Ties go to the name that sorts last.
    """
    model_name = F.when(as_of.isNull(), F.lit(None).cast("string"))
    for saved_at, name in sorted(
        ((timestamp, name) for name, timestamp in saved_times.items()), reverse=True
    ):
        model_name = model_name.when(
            as_of >= F.expr(f"TIMESTAMP_NTZ'{saved_at.isoformat()}'"), name
        )
    return model_name


def score_messages(parsed_df: DataFrame, model: RateModel) -> DataFrame:
    """Return ``status``, ``bad_field`` and ``prediction`` for each record from `parse_messages`.

    The status is ``bad_payload``, ``missing_field``, ``unseen_level`` or ``ok``. A value of the
    wrong JSON type is treated as an unseen level, even though it was parsed as null.
    """
    keys = [key for key in RECORD_KEYS if key.lower() in model.encoder.categorical]
    absent_template = "array_contains(absent, '{key}')"
    unseen_template = f"array_contains(mistyped, '{{key}}') OR {slot_column('{column}')} = {UNSEEN_SLOT}"

    def build_first_match_sql(predicate: str) -> str:
        match_exprs = (
            f"if({predicate.format(key=key, column=key.lower())}, '{key}', NULL)"
            for key in keys
        )
        return f"coalesce({', '.join([*match_exprs, 'string(NULL)'])})"

    return (
        model.predict_encoded(model.encoder.encode(parsed_df))
        .selectExpr(
            "*",
            f"{build_first_match_sql(absent_template)} first_absent",
            f"{build_first_match_sql(unseen_template)} first_unseen",
        )
        .selectExpr(
            "*",
            f"""CASE
                WHEN record_no = {UNREADABLE_RECORD_NO} THEN 'bad_payload'
                WHEN first_absent IS NOT NULL THEN 'missing_field'
                WHEN first_unseen IS NOT NULL THEN 'unseen_level'
                ELSE 'ok'
            END AS status""",
        )
        .selectExpr(
            "message_id",
            "record_no",
            "status",
            "if(status = 'bad_payload', NULL, coalesce(first_absent, first_unseen)) AS bad_field",
            "if(status = 'ok', prediction, NULL) AS prediction",
        )
    )


def score_records(
    records: Sequence[Mapping[str, object]], model: RateModel
) -> DataFrame:
    """Apply `score_messages` to a small batch of in-memory records, numbered in input order."""
    parsed_df = parse_records(model.spark, records)
    return score_messages(parsed_df, model).drop("message_id")
