"""Encodes feature values as *slots*, the integer indices that trees split on.

Every known level has a slot, ordered by feature and then by code point, with null last. Every bin
of a numeric feature also has a slot. A row is encoded as one slot per feature, which is a sparse
representation of its one-hot vector.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import accumulate

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewood.functions.values import finite_or_null, literal_array
from ratewood.models.splitting import SlotLayout
from ratewood.operators.cells import unpivot_levels
from ratewood.operators.joins import look_up
from ratewood.operators.ordering import with_row_index
from ratewood.operators.prepare import require_columns
from ratewood.workspace import create_local_df

UNSEEN_SLOT = -1
MAX_LISTED_LEVELS = 256

Levels = Mapping[str, Sequence[str | None]]


def slot_column(feature: str) -> str:
    return f"{feature}_slot"


def index_levels(levels: DataFrame, features: Sequence[str]) -> DataFrame:
    """Index distinct ``(feature, level)`` rows: ``level_no`` per feature, ``slot`` globally."""
    feature_no = F.array_position(literal_array(features, "string"), F.col("feature"))
    indexed_df = with_row_index(levels, [feature_no, F.asc_nulls_last("level")], "slot")
    first_slots = indexed_df.groupBy("feature").agg(F.min("slot").alias("first_slot"))
    return indexed_df.join(F.broadcast(first_slots), "feature").selectExpr(
        *levels.columns, "int(slot - first_slot) AS level_no", "int(slot) AS slot"
    )


@dataclass(frozen=True)
class Encoder:
    """A fitted vocabulary that maps feature values to slots.

    Attributes:
        level_counts: Number of levels of each categorical feature, in feature order.
        levels: Up to `MAX_LISTED_LEVELS` levels are stored as lists and inlined in the query plan
            as literals. Larger vocabularies are joined as a ``(feature, level, slot)`` table.
        bin_edges: Ascending thresholds of each numeric feature.
    """

    level_counts: Mapping[str, int]
    levels: Levels | DataFrame
    bin_edges: Mapping[str, Sequence[float]] = field(default_factory=dict)

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Encoder":
        """Build a vocabulary of all observed levels, with no minimum frequency."""
        distinct_df = unpivot_levels(df.select(*features), features).distinct()
        collected = distinct_df.limit(MAX_LISTED_LEVELS + 1).collect()
        if len(collected) <= MAX_LISTED_LEVELS:
            collected.sort(key=lambda row: (row.level is None, row.level))
            levels = {
                name: [row.level for row in collected if row.feature == name]
                for name in features
            }
            return cls.of_levels(df.sparkSession, levels)
        levels_df = index_levels(distinct_df, features).drop("level_no")
        counts = dict(levels_df.groupBy("feature").count().collect())
        return cls({name: counts.get(name, 0) for name in features}, levels_df)

    @classmethod
    def of_levels(cls, spark: SparkSession, levels: Levels) -> "Encoder":
        """Create an encoder from per-feature level lists, assigning slots in the given order."""
        encoder = cls({name: len(values) for name, values in levels.items()}, levels)
        if encoder.width <= MAX_LISTED_LEVELS:
            return encoder
        return cls(encoder.level_counts, encoder.level_table(spark))

    @property
    def is_listed(self) -> bool:
        return not isinstance(self.levels, DataFrame)

    @property
    def categorical(self) -> list[str]:
        return list(self.level_counts)

    @property
    def features(self) -> list[str]:
        return [*self.level_counts, *self.bin_edges]

    @property
    def slot_columns(self) -> list[str]:
        return [slot_column(name) for name in self.features]

    @property
    def slot_counts(self) -> list[int]:
        return [
            *self.level_counts.values(),
            *(len(e) + 1 for e in self.bin_edges.values()),
        ]

    @property
    def first_slots(self) -> dict[str, int]:
        return dict(
            zip(
                self.features, accumulate(self.slot_counts[:-1], initial=0), strict=True
            )
        )

    @property
    def width(self) -> int:
        return sum(self.slot_counts)

    @property
    def layout(self) -> SlotLayout:
        first_slots = np.array(list(self.first_slots.values()))
        return SlotLayout(
            self.slot_columns, first_slots, self.width, len(self.level_counts)
        )

    def without_numbers(self) -> "Encoder":
        return replace(self, bin_edges={}) if self.bin_edges else self

    def level_table(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary as a ``(feature, level, slot)`` DataFrame."""
        if not self.is_listed:
            return self.levels
        pairs = [
            (name, level) for name, values in self.levels.items() for level in values
        ]
        rows = [(*pair, slot) for slot, pair in enumerate(pairs)]
        return create_local_df(spark, rows, "feature string, level string, slot int")

    def encode(self, rows: DataFrame, *, strict: bool = False) -> DataFrame:
        """Add ``<feature>_slot`` columns.

        An unseen level maps to `UNSEEN_SLOT`, or fails the job if ``strict``. A missing numeric
        value maps to the lowest bin.
        """
        require_columns(rows, self.features)
        rows = (
            rows.withColumns(self._listed_slots)
            if self.is_listed
            else self._join_slots(rows)
        )
        if strict:
            rows = rows.withColumns(
                {slot_column(n): _require_known_slot(n) for n in self.categorical}
            )
        return self._add_bins(rows) if self.bin_edges else rows

    def n_unseen(self) -> Column:
        """Return a column that counts the unseen levels in each encoded row."""
        flags = (
            f"int({slot_column(name)} = {UNSEEN_SLOT})" for name in self.categorical
        )
        return F.expr(" + ".join(flags) or "0")

    def known_rows(self, rows: DataFrame) -> DataFrame:
        """Encode rows and drop those with any unseen level."""
        return self.encode(rows).filter(self.n_unseen() == 0)

    def one_hot(self, rows: DataFrame, *, strict: bool = False) -> DataFrame:
        """Encode rows for end users: unseen levels become null; adds ``n_unseen`` and ``width``."""
        slots = {
            name: F.expr(f"nullif({name}, {UNSEEN_SLOT})") for name in self.slot_columns
        }
        summary = {"n_unseen": self.n_unseen(), "width": F.lit(self.width)}
        return self.encode(rows, strict=strict).withColumns(slots | summary)

    @cached_property
    def _listed_slots(self) -> dict[str, Column]:
        slots = {}
        for name, values in self.levels.items():
            offset = self.first_slots[name]
            null_slot = offset + values.index(None) if None in values else UNSEEN_SLOT
            lookup = literal_array(
                [UNSEEN_SLOT, *range(offset, offset + len(values))], "int"
            )
            position = F.array_position(literal_array(values, "string"), F.expr(name))
            slots[slot_column(name)] = F.coalesce(
                lookup[position.cast("int")], F.lit(null_slot)
            )
        return slots

    def _join_slots(self, rows: DataFrame) -> DataFrame:
        for name in self.categorical:
            lookup_df = self.levels.filter(F.col("feature") == name)
            lookup_df = lookup_df.selectExpr(
                f"level AS {name}", f"slot AS {slot_column(name)}"
            )
            rows = look_up(rows.drop(slot_column(name)), lookup_df, [name])
        return rows.fillna(
            UNSEEN_SLOT, [slot_column(name) for name in self.categorical]
        )

    def _add_bins(self, rows: DataFrame) -> DataFrame:
        for name, edges in self.bin_edges.items():
            slot = F.lit(self.first_slots[name])
            if edges:
                splits = [float("-inf"), *edges, float("inf")]
                bucketizer = Bucketizer(
                    splits=splits, inputCol="_number", outputCol="_bin"
                )
                rows = bucketizer.transform(
                    rows.withColumn("_number", finite_or_null(name))
                )
                slot += F.expr("coalesce(int(_bin), 0)")
            rows = rows.withColumn(slot_column(name), slot).drop("_number", "_bin")
        return rows


def _require_known_slot(feature: str) -> Column:
    slot = slot_column(feature)
    error_message = (
        f"concat('unseen level of {feature}: ', coalesce({feature}, '(null)'))"
    )
    return F.expr(f"if({slot} = {UNSEEN_SLOT}, raise_error({error_message}), {slot})")
