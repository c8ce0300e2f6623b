"""A fitted forest, consisting of an encoder and a DataFrame of trees."""

import hashlib
import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewood.functions.values import quoted
from ratewood.models import cards
from ratewood.models.batches import arrow_schema
from ratewood.models.encoder import UNSEEN_SLOT, Encoder
from ratewood.models.rate_model import OnUnseen, RateModel
from ratewood.models.walking import (
    NODE_ARRAYS,
    TraversalSummariser,
    Traversal,
    ForestTraverser,
)
from ratewood.operators import joins
from ratewood.operators.prepare import require_columns
from ratewood.workspace import checkpoint, create_local_df, get_compute_partition_count

TREE_DDL = (
    "tree_no int, slots array<int>, off_children array<int>, on_children array<int>, "
    "rates array<double>"
)
BYTES_PER_NODE = 20
CELLS_PER_SLICE = 50_000


def get_max_tree_bytes(max_depth: int) -> int:
    """Return the size in bytes of a fully grown tree of the given depth."""
    return BYTES_PER_NODE << (max_depth + 1)


@dataclass(frozen=True)
class Forest(RateModel):
    """Predicts claims per year as the mean leaf rate over its trees.

    Attributes:
        trees: One row per tree, with the schema `TREE_DDL`.
        by: Integer column, present in both trees and input rows, that selects among forests
            sharing an encoder, such as a fold or a region's slot. None for a single forest.
        stored_card: The checkpointed rate card, set by `pinned`.
    """

    encoder: Encoder
    trees: DataFrame
    n_trees: int
    max_depth: int
    by: str | None = None
    stored_card: cards.RateCard | None = None

    def predict(
        self, rows: DataFrame, on_unseen: OnUnseen = "error", name: str = "prediction"
    ) -> DataFrame:
        """Add predictions, skipping encoding with a broadcast join to the tariff where possible."""
        if on_unseen != "null" or self.tariff_bytes > joins.BROADCAST_BYTES:
            return super().predict(rows, on_unseen, name)
        require_columns(rows, self.encoder.features)
        tariff = self.card.tariff().withColumnRenamed("prediction", name)
        return joins.join_null_safe(
            rows.drop(name), F.broadcast(tariff), self.encoder.features
        )

    def predict_encoded(
        self, encoded_df: DataFrame, name: str = "prediction"
    ) -> DataFrame:
        """Score encoded rows. An unseen level takes the off child at every split on its feature."""
        if self.card:
            return self.card.look_up(encoded_df, name)

        def compute_mean_rate(traversal: Traversal) -> dict[str, np.ndarray]:
            return {name: traversal.rates().mean(axis=1)}

        # With numeric features most rows are distinct, so deduplication is not worth the cost.
        traverse = self.walk if self.encoder.bin_edges else self.walk_distinct
        return traverse(encoded_df, compute_mean_rate, f"{name} double")

    @property
    def spark(self) -> SparkSession:
        return self.trees.sparkSession

    @cached_property
    def identity(self) -> str:
        """A digest of the trees, levels and bin edges."""
        tables = self.trees, self.encoder.level_table(self.spark)
        digests = [
            t.agg(F.bit_xor(F.xxhash64(*sorted(t.columns)))).first()[0] for t in tables
        ]
        return hashlib.sha256(
            json.dumps([digests, self.encoder.bin_edges]).encode()
        ).hexdigest()

    @cached_property
    def card(self) -> cards.RateCard | None:
        """The rate card, or None if the level combinations cannot all be precomputed."""
        if (
            not self._is_plain
            or cards.get_card_size(self.encoder) > cards.MAX_CARD_CELLS
        ):
            return None
        return self.stored_card or cards.RateCard.of_trees(
            self.encoder, self.trees, self.n_trees
        )

    @property
    def tariff_bytes(self) -> float:
        """Estimated size of the rate card keyed by level strings; infinite if there is no card."""
        return self.card.tariff_bytes if self.card else math.inf

    def pinned(self) -> "Forest":
        """Return this forest with its rate card checkpointed, for reuse across many inputs."""
        if self.stored_card or not self.card:
            return self
        return replace(
            self, stored_card=replace(self.card, rates=checkpoint(self.card.rates))
        )

    def with_trees(self, trees: DataFrame, **changes: object) -> "Forest":
        return replace(self, trees=trees, stored_card=None, **changes)

    def member(self, member_id: int) -> "Forest":
        """Return the single forest whose ``by`` column equals ``member_id``."""
        return self.with_trees(
            self.trees.filter(F.col(self.by) == member_id).drop(self.by), by=None
        )

    def for_level(self, level: str | None) -> "Forest":
        """Return the forest that `TrainingSet.fit_per_level` fitted for the given level."""
        features = self.encoder.categorical
        ddl = ", ".join(f"{name} string" for name in features)
        level_df = create_local_df(self.spark, [[level] * len(features)], ddl)
        slot = self.encoder.without_numbers().encode(level_df).first()[self.by]
        if slot == UNSEEN_SLOT:
            raise KeyError(f"no forest was fitted for level {level!r}")
        return self.member(slot)

    def walk(
        self,
        encoded_df: DataFrame,
        summariser: TraversalSummariser,
        ddl: str,
        input_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Traverse all trees for each encoded row and add the columns computed by ``summariser``.

        Trees are broadcast if they are small enough. Otherwise rows and trees are cogrouped, which
        requires a shuffle.

        Args:
            ddl: Schema of the summariser's output columns.
            input_cols: Additional non-null columns that the summariser reads from `Traversal.rows`.
        """
        if self._shared_trees is None:
            return self.walk_distinct(encoded_df, summariser, ddl, input_cols)
        trees_bc = self._shared_trees
        schema = arrow_schema(ddl)
        make_traverser = self._new_walker

        @F.arrow_udf(ddl)
        def summarise(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            # A traverser uses twice the memory of its trees, so cache only one forest at a time.
            @lru_cache(1)
            def get_traverser(member_id: int) -> ForestTraverser:
                return make_traverser(
                    trees_bc.value.filter(
                        pc.equal(trees_bc.value["_member"], member_id)
                    )
                )

            for batch in batches:
                rows = pa.Table.from_struct_array(batch)
                members, results = rows["_member"].to_numpy(), []
                for member_id in np.unique(members):
                    member_rows = rows.filter(members == member_id)
                    results.append(
                        get_traverser(member_id).summarise(
                            member_rows, summariser, schema
                        )
                    )
                reordered = pa.concat_tables(results).take(
                    members.argsort(kind="stable").argsort()
                )
                yield reordered.to_struct_array().combine_chunks()

        udf_input = F.struct(self._member, *self.encoder.slot_columns, *input_cols)
        summary_df = encoded_df.withColumn("_summary", summarise(udf_input))
        return summary_df.select(*map(quoted, encoded_df.columns), "_summary.*")

    def walk_cells(
        self, cells: DataFrame, summariser: TraversalSummariser, ddl: str
    ) -> DataFrame:
        """Repartition and `walk` aggregated cells, which are too small for Spark to parallelise."""
        return self.walk(
            cells.repartition(get_compute_partition_count(cells.sparkSession)),
            summariser,
            ddl,
        )

    def walk_distinct(
        self,
        encoded_df: DataFrame,
        summariser: TraversalSummariser,
        ddl: str,
        input_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Run `walk` once per distinct cell and join the results back. Suits low cardinality."""
        keys = list(
            dict.fromkeys(
                filter(None, [self.by, *self.encoder.slot_columns, *input_cols])
            )
        )
        cells = encoded_df.select(*keys).distinct()
        if self._shared_trees is None:
            summary_df = self._walk_by_shuffle(checkpoint(cells), summariser, ddl)
        else:
            repartitioned_df = cells.repartition(
                get_compute_partition_count(cells.sparkSession)
            )
            summary_df = self.walk(repartitioned_df, summariser, ddl, input_cols)
        return joins.look_up(encoded_df, checkpoint(summary_df), keys)

    def _walk_by_shuffle(
        self, cells: DataFrame, summariser: TraversalSummariser, ddl: str
    ) -> DataFrame:
        """Hash-partition each forest's cells into slices and replicate the forest to each slice."""
        keys = cells.columns
        schema = arrow_schema(ddl)
        make_traverser = self._new_walker

        def summarise(rows: pa.Table, trees: pa.Table) -> pa.Table:
            summary = make_traverser(trees).summarise(rows, summariser, schema)
            return pa.table(
                [*rows.select(keys).columns, *summary.columns], [*keys, *schema.names]
            )

        def assign_slices(df: DataFrame, slice_expr: str) -> DataFrame:
            n_slices = F.expr(f"int(count(*) DIV {CELLS_PER_SLICE}) + 1 AS _n_slices")
            slice_counts = cells.groupBy(self._member).agg(n_slices)
            joined = df.select("*", self._member).join(slice_counts, "_member")
            return joined.selectExpr(
                *df.columns, "_member AS _forest", f"{slice_expr} AS _slice"
            )

        rows = assign_slices(cells, f"pmod(hash({', '.join(keys)}), _n_slices)")
        trees = assign_slices(self.trees, "explode(sequence(0, _n_slices - 1))")
        groups = rows.groupBy("_forest", "_slice").cogroup(
            trees.groupBy("_forest", "_slice")
        )
        key_ddl = ", ".join(f"{name} {dtype}" for name, dtype in cells.dtypes)
        return groups.applyInArrow(summarise, f"{key_ddl}, {ddl}")

    @property
    def _is_plain(self) -> bool:
        return self.by is None and not self.encoder.bin_edges

    @property
    def _member(self) -> Column:
        return F.expr(f"int({self.by or 0}) AS _member")

    @property
    def _new_walker(self) -> partial[ForestTraverser]:
        return partial(
            ForestTraverser, layout=self.encoder.layout, max_depth=self.max_depth
        )

    @cached_property
    def _shared_trees(self) -> Broadcast | None:
        """The broadcast trees, if their worst-case or measured size is within the limit."""
        n_bytes = self.n_trees * get_max_tree_bytes(self.max_depth)
        if self.by or n_bytes > joins.BROADCAST_BYTES:
            n_bytes = BYTES_PER_NODE * (
                self.trees.selectExpr("sum(size(rates))").first()[0] or 0
            )
        if n_bytes > joins.BROADCAST_BYTES:
            return None
        trees = self.trees.select(self._member, "tree_no", *NODE_ARRAYS).toArrow()
        return self.spark.sparkContext.broadcast(trees)
