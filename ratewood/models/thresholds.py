"""Candidate split thresholds for numeric features. By default, every distinct value is one."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewood.functions.values import finite_or_null, literal_array
from ratewood.models.encoder import Encoder, slot_column
from ratewood.models.splitting import SlotLayout
from ratewood.operators.bands import assign_quantile_bands, unpivot_numeric_features
from ratewood.operators.joins import look_up
from ratewood.operators.ordering import with_row_index
from ratewood.workspace import checkpoint, stage


@dataclass(frozen=True)
class Thresholds:
    """Candidate split slots for training: the encoder's slots followed by the numeric slots.

    The values stay in a DataFrame. A fitted forest keeps only the thresholds its trees use.

    Attributes:
        values: The ``slot`` for each ``feature`` and ``value``. Slots increase with the value.
        slots: The slot range of each numeric feature.
    """

    encoder: Encoder
    values: DataFrame | None
    slots: Mapping[str, range]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        encoder: Encoder,
        features: Sequence[str],
        max_bins: int | None = None,
    ) -> "Thresholds":
        """Assign a slot to each distinct value, or to each quantile bin if ``max_bins`` is set."""
        if not features:
            return cls(encoder, None, {})
        feature_index = (
            F.array_position(literal_array(features, "string"), F.col("feature")) - 1
        )
        values_df = unpivot_numeric_features(df, features)
        if max_bins:
            slot_offset = feature_index * (max_bins + 1) + F.col("band")
            values_df = stage(
                assign_quantile_bands(values_df, max_bins).withColumn(
                    "place", slot_offset
                )
            )
        else:
            values_df = with_row_index(
                values_df.distinct(), [feature_index, "value"], "place"
            )
        values_df = values_df.selectExpr(
            "feature", "value", f"int(place + {encoder.width}) AS slot"
        )
        # Missing values share the slot of the minimum value, if the feature has one.
        first_slot = F.expr(
            "coalesce(min(slot) FILTER (WHERE value IS NOT NULL), min(slot))"
        )
        bounds = (
            values_df.groupBy("feature").agg(first_slot, F.max("slot") + 1).collect()
        )
        slot_ranges = {name: range(start, stop) for name, start, stop in bounds}
        empty_range = range(encoder.width, encoder.width)
        return cls(
            encoder,
            values_df,
            {name: slot_ranges.get(name, empty_range) for name in features},
        )

    @property
    def layout(self) -> SlotLayout:
        base_layout = self.encoder.layout
        numeric_ranges = self.slots.values()
        return base_layout._replace(
            slot_columns=[*base_layout.slot_columns, *map(slot_column, self.slots)],
            first_slots=np.array(
                [*base_layout.first_slots, *(slots.start for slots in numeric_ranges)]
            ),
            width=max([base_layout.width, *(slots.stop for slots in numeric_ranges)]),
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add a slot column for each feature to the training rows."""
        df = self.encoder.encode(df)
        for name, slots in self.slots.items():
            lookup_df = self.values.filter(
                (F.col("feature") == name) & F.isnotnull("value")
            )
            lookup_df = lookup_df.selectExpr(
                f"value AS {name}", f"slot AS {slot_column(name)}"
            )
            df = look_up(df.withColumn(name, finite_or_null(name)), lookup_df, [name])
            df = df.fillna(slots.start, [slot_column(name)])
        return df

    def keep_used(self, trees_df: DataFrame) -> tuple[Encoder, DataFrame]:
        """Return an encoder with only the used thresholds, and the trees remapped to its slots."""
        if not self.slots:
            return self.encoder, trees_df
        used_slots_df = trees_df.selectExpr("explode(slots) AS slot").distinct()
        used_thresholds = sorted(
            self.values.join(used_slots_df, "slot")
            .groupBy("slot")
            .min("value")
            .collect()
        )
        edges = {
            name: [x for slot, x in used_thresholds if slot in slots]
            for name, slots in self.slots.items()
        }
        encoder = replace(self.encoder, bin_edges=edges)
        new_slots = (
            encoder.first_slots[name] + 1 + i
            for name in edges
            for i in range(len(edges[name]))
        )
        remap = partial(
            _remap_slots,
            dict(zip((slot for slot, _ in used_thresholds), new_slots, strict=True)),
        )
        return encoder, checkpoint(trees_df.mapInArrow(remap, trees_df.schema))


def _remap_slots(
    new: dict[int, int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = [
            [new.get(slot, slot) for slot in tree]
            for tree in batch["slots"].to_pylist()
        ]
        column_index = batch.schema.get_field_index("slots")
        yield batch.set_column(
            column_index, "slots", pa.array(slots, batch["slots"].type)
        )
