import gc

import numpy as np

from ratewood.models.training import ForestSettings, TrainingSet
from ratewood.models.walking import ForestTraverser
from tests.test_training_memory import policies


def test_task_holds_one_forest_traverser_at_a_time(spark):
    training_set = TrainingSet.of(policies(spark, 200, 2))
    forests = training_set.fit_members(
        ForestSettings(n_trees=2, max_depth=2), [[0]] * 5
    )
    cells_df = forests.encoder.encode(training_set.cells)
    cells_df = cells_df.selectExpr("*", "explode(sequence(0, 4)) AS member").coalesce(1)

    def count_live_traversers(traversal):
        gc.collect()
        n_traversers = sum(type(obj) is ForestTraverser for obj in gc.get_objects())
        return {"n_walkers": np.full(traversal.rows.num_rows, n_traversers)}

    result_df = forests.walk(cells_df, count_live_traversers, "n_walkers long")
    assert {row.n_walkers for row in result_df.collect()} == {1}
