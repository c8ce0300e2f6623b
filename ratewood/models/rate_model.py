"""Common model interface used by the scoring jobs."""

import math
from abc import ABC, abstractmethod
from typing import Literal, Self, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewood.functions.values import quoted
from ratewood.models.encoder import Encoder

OnUnseen = Literal["error", "null", "zero"]


class RateModel(ABC):
    """Predicts claims per year. The encoder defines the input columns and their known levels."""

    spark: SparkSession
    encoder: Encoder

    def predict(
        self, df: DataFrame, on_unseen: OnUnseen = "error", name: str = "prediction"
    ) -> DataFrame:
        """Add a column with each row's predicted rate.

        Args:
            on_unseen: How to handle levels unknown to the encoder: fail the job (``error``),
                predict null (``null``), or encode them as all-zero indicators (``zero``).
        """
        if on_unseen not in get_args(OnUnseen):
            raise ValueError(f"unknown way to treat unseen levels: {on_unseen!r}")
        df = df.drop(name)
        scored_df = self.predict_encoded(
            self.encoder.encode(df, strict=on_unseen == "error"), name
        )
        if on_unseen != "zero":
            scored_df = scored_df.withColumn(
                name, F.when(self.encoder.n_unseen() == 0, F.col(name))
            )
        return scored_df.select(*map(quoted, df.columns), name)

    @abstractmethod
    def predict_encoded(
        self, encoded_df: DataFrame, name: str = "prediction"
    ) -> DataFrame:
        """Add predictions to encoded rows, treating unseen levels as all-zero indicators."""

    @property
    @abstractmethod
    def identity(self) -> str:
        """Unique identifier, stable across save and load and distinct for same-named models."""

    @property
    def tariff_bytes(self) -> float:
        """Size in bytes of the cell-to-rate lookup table, or infinity if there is none."""
        return math.inf

    def pinned(self) -> Self:
        """Return this model prepared for repeated scoring."""
        return self
