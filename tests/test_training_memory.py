"""Check per-task memory use and data transfer during forest training, using synthetic policies."""

from ratewood.models import growing
from ratewood.models.training import ForestSettings, fit_forest


def policies(spark, n_rows, n_levels):
    features = "area", "vehbrand", "vehgas", "region"
    return spark.range(n_rows).selectExpr(
        "id AS row_no",
        "pmod(xxhash64(id), 3) AS claimnb",
        "double(1 + id % 4) / 4 AS exposure",
        "double(pmod(hash(id), 2000)) AS density",
        *(
            f"string(pmod(hash(id, '{name}'), {n_levels})) AS {name}"
            for name in features
        ),
    )


def test_high_cell_count_splits_into_more_tasks_without_changing_trees(
    spark, monkeypatch
):
    df = policies(spark, 60_000, 40)
    settings = ForestSettings(n_trees=300, max_depth=1)
    original_grow_block = growing._grow_block

    def grow_block_with_size_check(*args):
        if args[-1]["sums"].nbytes > 20 << 20:
            raise MemoryError("one task was given too many sums")
        return original_grow_block(*args)

    with monkeypatch.context() as patch:
        patch.setattr(growing, "_grow_block", grow_block_with_size_check)
        small_task_trees = sorted(fit_forest(df, settings).trees.collect())
    monkeypatch.setattr(growing, "TASK_BYTES", 1 << 30)
    assert small_task_trees == sorted(fit_forest(df, settings).trees.collect())
