"""Operators for scoring requests, which may be delivered more than once."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewood.schema import CATEGORICAL_FEATURES


def deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate requests, keeping the request ID, the categorical features and ``columns``.

    Redeliveries are exact duplicates, so only the selected columns need shuffling and comparing.
    """
    return requests.select("request_id", *CATEGORICAL_FEATURES, *columns).distinct()


def first_deliveries(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream by request ID. No watermark is set, as it would drop late requests.

    Streaming deduplication has no partial aggregation before the shuffle. Duplicates within each
    Arrow batch are dropped first, so that a constantly resent request cannot overload one task.
    """
    is_first = F.arrow_udf(_is_first_in_batch, "boolean").asNondeterministic()
    return stream.filter(is_first("request_id")).dropDuplicates(["request_id"])


def _is_first_in_batch(request_ids: pa.Array) -> pa.Array:
    is_first = np.zeros(len(request_ids), bool)
    is_first[np.unique(request_ids, return_index=True)[1]] = True
    return pa.array(is_first)


def request_time() -> Column:
    """Return the caller's timestamp, falling back to the arrival time when it is null."""
    return F.coalesce("requested_at", "received_at")
