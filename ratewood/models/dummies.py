"""Dummy encoding of categorical features as named boolean columns, dropping the first level.

Null has no column, so it is encoded like the dropped level. The wide table is stored as column
groups that share a join key, so it supports any number of levels. Names that differ only in case
go to different groups, so that every group is readable in a case-insensitive session.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewood.functions.values import quoted
from ratewood.models.encoder import index_levels
from ratewood.operators.cells import unpivot_levels
from ratewood.operators.joins import look_up
from ratewood.schema import MOTOR_SPEC
from ratewood.sources import files, publishing
from ratewood.sources.tables import read_table
from ratewood.workspace import checkpoint

COLUMNS_PER_GROUP = 500


@dataclass(frozen=True)
class Dummies:
    """Fitted dummy encoding. ``columns`` lists each dummy's feature, level, name and group."""

    features: Sequence[str]
    columns: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str] = MOTOR_SPEC.categorical
    ) -> "Dummies":
        levels = (
            unpivot_levels(df.select(*features), features)
            .filter("level IS NOT NULL")
            .distinct()
        )
        dummy_levels = index_levels(levels, features).filter("level_no > 0")
        named_df = dummy_levels.selectExpr(
            "feature", "level", "slot", "concat(feature, '_', level) AS name"
        )
        bucket = F.expr(f"slot DIV {COLUMNS_PER_GROUP}")
        case_rank = F.row_number().over(
            Window.partitionBy(bucket, F.lower("name")).orderBy("slot")
        )
        return cls(
            features,
            checkpoint(named_df.withColumn("group", F.struct(bucket, case_rank))),
        )

    def true_names(self, df: DataFrame, key: str = MOTOR_SPEC.key) -> DataFrame:
        """Return each row's active dummy column name per feature, if any, and ``n_dummies``."""
        result = df.select(key, *self.features)
        for feature in self.features:
            lookup_df = self.columns.filter(F.col("feature") == feature).select(
                "level", "name"
            )
            result = look_up(
                result, lookup_df.toDF(feature, f"{feature}_dummy"), [feature]
            ).drop(feature)
        return result.withColumn("n_dummies", F.lit(self.columns.count()))

    def write(self, df: DataFrame, location: str, key: str = MOTOR_SPEC.key) -> None:
        """Write all column groups atomically. The first also holds the non-feature columns."""
        groups = self._groups()
        other_cols = map(quoted, df.drop(*self.features).columns)
        with publishing.publishing(df.sparkSession, location) as output_dir:
            df.selectExpr(*other_cols, *next(groups, ())).write.parquet(
                f"{output_dir}/{0:08d}"
            )
            for group_no, dummy_exprs in enumerate(groups, 1):
                df.selectExpr(key, *dummy_exprs).write.parquet(
                    f"{output_dir}/{group_no:08d}"
                )

    def _groups(self) -> Iterator[list[str]]:
        sorted_columns = self.columns.orderBy("group", "slot").toLocalIterator()
        for _, group_columns in groupby(
            sorted_columns, key=lambda column: column.group
        ):
            yield [
                f"{col.feature} <=> string(X'{col.level.encode().hex()}') AS {quoted(col.name)}"
                for col in group_columns
            ]


def read_dummies(spark: SparkSession, location: str) -> list[DataFrame]:
    """Read the column groups of a stored wide table, which can be joined on its key."""
    version = publishing.get_latest_version(spark, location)
    if version is None:
        raise FileNotFoundError(f"no table at {location}")
    names = sorted(files.list_names_descending(spark, version.path))
    return [read_table(spark, f"{version.path}/{name}") for name in names]
