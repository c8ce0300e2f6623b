import numpy as np
import pyarrow.compute as pc

from ratewood.models import growing_by_level
from ratewood.models.training import ForestSettings, fit_forest
from ratewood.schema import RateSpec
from tests.test_training_memory import policies


def test_each_numeric_feature_value_is_aggregated_in_one_task(spark, monkeypatch):
    policies_df = policies(spark, 60_000, 2)
    n_distinct_values = 2000
    n_emitted_keys = spark.sparkContext.accumulator(0)
    original_sum_nodes = growing_by_level._sum_nodes

    def spy_sum_nodes(*args):
        for batch in original_sum_nodes(*args):
            n_emitted_keys.add(len(pc.list_flatten(batch["key"])))
            yield batch

    monkeypatch.setattr(growing_by_level, "_sum_nodes", spy_sum_nodes)
    forest = fit_forest(
        policies_df, ForestSettings.single_tree(1), RateSpec(numeric=("density",))
    )

    (expected_rate,) = policies_df.selectExpr("sum(claimnb) / sum(exposure)").first()
    assert np.isclose(forest.trees.first().rates[0], expected_rate)
    assert n_distinct_values <= n_emitted_keys.value < 1.5 * n_distinct_values
