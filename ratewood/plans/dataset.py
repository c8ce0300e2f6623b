"""Access to a directory of the standard tables, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ratewood.models.forest import Forest
from ratewood.models.store import ModelFolder, ModelTables
from ratewood.schema import REQUEST_SCHEMA, STORED_POLICY_SCHEMA, UPDATE_SCHEMA
from ratewood.sources.tables import read_table
from ratewood.workspace import new_scratch_path

PRODUCTION_MODEL = "freq_v3"
PREVIOUS_MODEL = "freq_v2"
NEXT_MODEL = "freq_v4"


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    def location(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    @property
    def deliveries(self) -> str:
        return f"lines:{self.location('policy_csv_lines')}"

    @property
    def models(self) -> ModelTables:
        return ModelTables(
            self.spark, self.location("saved_models"), self.location("model_trees")
        )

    def model_in_service(self) -> Forest:
        return self.models.load(PRODUCTION_MODEL)

    def policies(self) -> DataFrame:
        return read_table(self.spark, self.location("policies"), STORED_POLICY_SCHEMA)

    def updates(self) -> DataFrame:
        return read_table(self.spark, self.location("policy_updates"), UPDATE_SCHEMA)

    def requests(self) -> DataFrame:
        return read_table(self.spark, self.location("scoring_requests"), REQUEST_SCHEMA)


def get_scratch_model_store(spark: SparkSession) -> ModelFolder:
    return ModelFolder(spark, new_scratch_path(spark, "models"))
