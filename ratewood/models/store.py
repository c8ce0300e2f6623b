"""Stores for named models, backed by a directory that jobs write to or by a pair of tables."""

import json
import re
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Protocol

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratewood.models.custom import CustomModel
from ratewood.models.encoder import Encoder
from ratewood.models.forest import TREE_DDL, Forest
from ratewood.models.rate_model import RateModel
from ratewood.schema import CATEGORICAL_FEATURES
from ratewood.sources import files, publishing
from ratewood.sources.tables import read_table

_MODEL_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")
_METADATA_FILE = "model.json"


class ModelNotFoundError(FileNotFoundError):
    """Raised when no model has been saved under the requested name."""


class ModelStore(Protocol):
    """Read interface used for scoring. Every call reflects the current state of the store."""

    def saved_times(self) -> dict[str, datetime]:
        """Return each model's save time as a timezone-naive UTC datetime."""

    def load(self, name: str) -> RateModel:
        """Load the model with this exact name, or raise `ModelNotFoundError`."""

    def load_all(self) -> dict[str, RateModel]:
        """Load all models, keyed by name."""


@dataclass(frozen=True)
class ModelFolder:
    """Stores models under ``<folder>/<name>``.

    Saving atomically replaces any existing model of the same name once all files are written.
    """

    spark: SparkSession
    folder: str

    def save(
        self, name: str, model: RateModel, saved_at: datetime | None = None
    ) -> None:
        """Save the model's encoder together with its trees or custom pipeline stages."""
        if not _MODEL_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a model name holds letters, digits, '.', '_' and '-', not {name!r}"
            )
        encoder = model.encoder
        metadata = {
            "level_counts": encoder.level_counts,
            "levels": encoder.levels if encoder.is_listed else None,
            "bin_edges": encoder.bin_edges,
        }
        with publishing.publishing(self.spark, self._location(name)) as path:
            if isinstance(model, Forest):
                model.trees.write.parquet(f"{path}/trees")
                metadata.update(
                    kind="forest", n_trees=model.n_trees, max_depth=model.max_depth
                )
                metadata.update(by=model.by)
            else:
                model.stages.save(f"{path}/stages")
                metadata.update(kind="mllib")
            if not encoder.is_listed:
                encoder.levels.write.parquet(f"{path}/levels")
            timestamp = saved_at or datetime.now(UTC)
            timestamp = (
                timestamp.astimezone(UTC).replace(tzinfo=None)
                if timestamp.tzinfo
                else timestamp
            )
            metadata_json = json.dumps(
                metadata | {"saved_at": timestamp.isoformat()}, indent=2
            )
            files.write_text(self.spark, f"{path}/{_METADATA_FILE}", metadata_json)

    def load(self, name: str) -> RateModel:
        path, metadata = self._latest(name)
        if not metadata:
            raise ModelNotFoundError(f"no model named {name!r} in {self.folder}")
        inline_levels = metadata["levels"]
        levels = (
            self.spark.read.parquet(f"{path}/levels")
            if inline_levels is None
            else inline_levels
        )
        encoder = Encoder(metadata["level_counts"], levels, metadata["bin_edges"])
        if metadata["kind"] == "mllib":
            return CustomModel(
                self.spark, encoder, PipelineModel.load(f"{path}/stages")
            )
        ddl = f"{metadata['by']} int, {TREE_DDL}" if metadata["by"] else TREE_DDL
        trees_df = self.spark.read.schema(ddl).parquet(f"{path}/trees")
        return Forest(
            encoder,
            trees_df,
            metadata["n_trees"],
            metadata["max_depth"],
            metadata["by"],
        )

    def load_all(self) -> dict[str, RateModel]:
        return {name: self.load(name) for name in self.saved_times()}

    def saved_times(self) -> dict[str, datetime]:
        names = sorted(files.list_names_descending(self.spark, self.folder))
        timestamps = {name: self._latest(name)[1].get("saved_at") for name in names}
        return {
            name: datetime.fromisoformat(timestamp)
            for name, timestamp in timestamps.items()
            if timestamp
        }

    def _latest(self, name: str) -> tuple[str, dict]:
        """Return the path and metadata of a model's latest version; both empty if there is none."""
        version = _MODEL_NAME_PATTERN.fullmatch(name) and publishing.get_latest_version(
            self.spark, self._location(name)
        )
        if not version:
            return "", {}
        return version.path, json.loads(
            files.read_text(self.spark, f"{version.path}/{_METADATA_FILE}")
        )

    def _location(self, name: str) -> str:
        return f"{self.folder}/{name}"


@dataclass(frozen=True)
class ModelTables:
    """Loads externally trained forests from a metadata table and a tree table.

    Attributes:
        models: Location of a table with one row per model: ``model_name``, ``saved_at``,
            ``n_trees``, ``max_depth`` and a ``<feature>_levels`` array per feature.
        trees: Location of a table with one row per tree: ``model_name``, ``tree_no`` and
            ``nodes``, an array of ``(slot, off_child, on_child, rate)``.
    """

    spark: SparkSession
    models: str
    trees: str
    features: tuple[str, ...] = CATEGORICAL_FEATURES

    def saved_times(self) -> dict[str, datetime]:
        return dict(self._descriptions().select("model_name", "saved_at").collect())

    def load(self, name: str) -> Forest:
        metadata = self._descriptions().filter(F.col("model_name") == name).first()
        if metadata is None:
            raise ModelNotFoundError(f"no model named {name!r} in {self.models}")
        return self._forest(metadata, read_table(self.spark, self.trees))

    def load_all(self) -> dict[str, Forest]:
        trees_df = read_table(self.spark, self.trees)
        metadata_rows = sorted(
            self._descriptions().collect(), key=lambda row: row.model_name
        )
        return {row.model_name: self._forest(row, trees_df) for row in metadata_rows}

    def _descriptions(self) -> DataFrame:
        levels_ddl = ", ".join(f"{name}_levels array<string>" for name in self.features)
        ddl = f"model_name string, saved_at timestamp_ntz, n_trees int, max_depth int, {levels_ddl}"
        return read_table(self.spark, self.models, StructType.fromDDL(ddl))

    def _forest(self, metadata: Row, trees_df: DataFrame) -> Forest:
        model_trees_df = trees_df.filter(
            F.col("model_name") == metadata.model_name
        ).selectExpr(
            "tree_no",
            "nodes.slot AS slots",
            "nodes.off_child AS off_children",
            "nodes.on_child AS on_children",
            "nodes.rate AS rates",
        )
        levels = {name: metadata[f"{name}_levels"] for name in self.features}
        encoder = Encoder.of_levels(self.spark, levels)
        return Forest(encoder, model_trees_df, metadata.n_trees, metadata.max_depth)
