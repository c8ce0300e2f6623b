"""Run a job from the command line: ``python -m ratewood <job> --help`` lists its options.

Options that many runs share can be kept in a file, one per line, and passed as ``@<file>``.
"""

import argparse
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from ratewood.jobs import backtest, build, ingest, maintain, score, upkeep
from ratewood.models.dummies import Dummies
from ratewood.models.scoring import score_records
from ratewood.models.store import ModelFolder, ModelStore, ModelTables
from ratewood.models.tuning import DEFAULT_GRID, Grid
from ratewood.operators.splits import TEST_FRACTION
from ratewood.plans.catalogue import all_queries
from ratewood.schema import DEFAULT_SEED, NUMERIC_FEATURES, UPDATE_SCHEMA, RateSpec
from ratewood.session import get_session
from ratewood.sources.tables import read_table, write_table
from ratewood.streaming import cell_rates, deliveries, scoring
from ratewood.streaming.runner import Pace

Options = argparse.Namespace

_REQUIRED_OPTION_HELP = {
    "csv": "a CSV file or folder, or lines:<location> for a table of delivered lines",
    "landing": "the folder in which CSV files appear",
    "table": "location of the input table",
    "policies": "location of the stored policy table",
    "updates": "location of the table of policy updates",
    "source": "a folder table, or a folder in which Parquet files appear",
    "output": "location of the result",
    "quarantine": "location for the rows that are set aside",
    "models": "the model folder, or with --trees the table of models",
    "name": "the model's name",
    "new-models": "the folder for the new model",
    "new-name": "the new model's name",
    "data": "a folder of the standard tables",
    "records": "a JSON array of request records",
}


def _open_model_store(spark: SparkSession, given: Options) -> ModelStore:
    if given.trees:
        return ModelTables(spark, given.models, given.trees)
    return ModelFolder(spark, given.models)


def _build_trigger_config(given: Options) -> Pace:
    return Pace(given.every, given.max_files)


def _ingest(spark: SparkSession, given: Options) -> None:
    """Load CSV deliveries into the policy table unless it exists."""
    ingest.ingest_if_absent(spark, given.csv, given.policies, given.quarantine)


def _ingest_inferred(spark: SparkSession, given: Options) -> None:
    """Store each CSV file with its own columns and inferred types, unless the store exists."""
    ingest.ingest_inferred(spark, given.csv, given.output, given.quarantine)


def _validate(spark: SparkSession, given: Options) -> None:
    """Check the policy table and quarantine the rows that break a rule."""
    maintain.validate_policies(spark, given.policies, given.quarantine).orderBy(
        "rule"
    ).show()


def _upsert(spark: SparkSession, given: Options) -> None:
    """Merge updates into a table with one current row per policy."""
    maintain.upsert_policies(
        spark, given.policies, given.updates, given.output, given.quarantine
    )


def _dummies(spark: SparkSession, given: Options) -> None:
    """Store the policies with a boolean column for each level."""
    policies = ingest.read_policies(spark, given.policies)
    Dummies.fit(policies).write(policies, given.output)


def _build(spark: SparkSession, given: Options) -> None:
    """Tune a forest, score it on a holdout and save it."""
    built = build.build_model(
        spark,
        given.policies,
        given.models,
        given.name,
        given.seed,
        Grid(tuple(given.depths), tuple(given.sizes)),
        given.test_share,
        RateSpec(
            numeric=tuple(given.numeric),
            max_bins=given.max_bins,
            weighted=given.weighted,
        ),
        strict=given.strict,
    )
    candidates = built.search_scores.select(
        "max_depth", "n_trees", "mean_r2", "is_best"
    )
    candidates.distinct().orderBy("max_depth", "n_trees").show(
        len(given.depths) * len(given.sizes)
    )


def _retrain(spark: SparkSession, given: Options) -> None:
    """Fit a forest of a saved one's size on the updated policies, and compare the two."""
    build.retrain_model(
        ingest.read_policies(spark, given.policies),
        read_table(spark, given.updates, UPDATE_SCHEMA),
        _open_model_store(spark, given).load(given.name),
        ModelFolder(spark, given.new_models),
        given.new_name,
    )


def _refresh(spark: SparkSession, given: Options) -> None:
    """Re-estimate the leaf rates of a saved forest, keeping its splits."""
    policies = ingest.read_policies(spark, given.policies)
    old = _open_model_store(spark, given).load(given.name)
    build.refresh(policies, old, ModelFolder(spark, given.new_models), given.new_name)


def _backtest(spark: SparkSession, given: Options) -> None:
    """Replay monthly retraining, and store the predictions for each month's new policies."""
    policies = ingest.read_policies(spark, given.policies)
    replayed = backtest.backtest_monthly(
        policies, read_table(spark, given.updates, UPDATE_SCHEMA)
    )
    write_table(replayed.predictions, given.output, replace=True)


def _predict(spark: SparkSession, given: Options) -> None:
    """Print the answers for a few records as JSON lines."""
    answers = score_records(
        json.loads(given.records), _open_model_store(spark, given).load(given.name)
    )
    for answer in sorted(answers.collect()):
        print(json.dumps(answer.asDict()))


def _score(spark: SparkSession, given: Options) -> None:
    """Write every row of a table with its prediction."""
    score.score_table(
        spark, _open_model_store(spark, given), given.name, given.table, given.output
    )


def _score_requests(spark: SparkSession, given: Options) -> None:
    """Answer each request with the model that it names."""
    score.score_requests(
        spark, _open_model_store(spark, given), given.table, given.output
    )


def _score_messages(spark: SparkSession, given: Options) -> None:
    """Answer the records in a table of JSON messages."""
    score.score_message_table(
        spark,
        _open_model_store(spark, given),
        given.name,
        given.table,
        given.output,
        given.quarantine,
    )


def _rescore(spark: SparkSession, given: Options) -> None:
    """Bring a scored table up to date with policy updates."""
    forest = _open_model_store(spark, given).load(given.name)
    changes = score.rescore_updated(
        spark, forest, given.policies, given.updates, given.output
    )
    changes.groupBy("reason").count().show()


def _upkeep(spark: SparkSession, given: Options) -> None:
    """Merge deliveries and updates into the policies, validate them and score them all."""
    tables = given.policies, given.output, given.csv, given.updates
    refreshed = upkeep.refresh_portfolio(
        spark, _open_model_store(spark, given), given.name, *tables
    )
    refreshed.rules.orderBy("rule").show()


def _serve(spark: SparkSession, given: Options) -> None:
    """Answer a stream of requests with one model."""
    scoring.serve_model(
        spark,
        _open_model_store(spark, given),
        given.name,
        given.source,
        given.output,
        _build_trigger_config(given),
    ).awaitTermination()


def _serve_latest(spark: SparkSession, given: Options) -> None:
    """Answer each request of a stream once, with the newest model of its time."""
    scoring.serve_latest_model(
        spark,
        _open_model_store(spark, given),
        given.source,
        given.output,
        _build_trigger_config(given),
    ).awaitTermination()


def _monitor(spark: SparkSession, given: Options) -> None:
    """Keep daily figures on a stream of requests."""
    scoring.monitor_scoring(
        spark,
        _open_model_store(spark, given),
        given.source,
        given.output,
        _build_trigger_config(given),
    ).awaitTermination()


def _watch_deliveries(spark: SparkSession, given: Options) -> None:
    """Load CSV deliveries as they land."""
    query = deliveries.ingest_deliveries(
        spark, given.landing, given.output, _build_trigger_config(given)
    )
    query.awaitTermination()


def _track_rates(spark: SparkSession, given: Options) -> None:
    """Keep the policies and the cell rates current from a stream of updates."""
    cell_rates.track_cell_rates(
        spark, given.policies, given.source, given.output, _build_trigger_config(given)
    ).awaitTermination()


def _query(spark: SparkSession, given: Options) -> None:
    """Run a ready-made query, and store its result or show the first rows."""
    result = all_queries()[given.query](spark, given.data)
    if given.output:
        write_table(result, given.output, replace=given.replace)
    else:
        result.show(given.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ratewood",
        description="Claim-frequency jobs on Spark.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=logging.getLevelNamesMapping()
    )
    jobs = parser.add_subparsers(required=True, metavar="job")

    def add(
        run: Callable, required: str, *, streams: bool = False
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        job = jobs.add_parser(name, help=run.__doc__, description=run.__doc__)
        job.set_defaults(run=run)
        for option in required.split():
            job.add_argument(
                f"--{option}", required=True, help=_REQUIRED_OPTION_HELP[option]
            )
        if "models" in required and run is not _build:
            job.add_argument(
                "--trees", help="the table of trees, for models kept in tables"
            )
        if streams:
            job.add_argument(
                "--every", help="keep running, with a batch this often: '1 minute'"
            )
            job.add_argument("--max-files", type=int, help="most files in one batch")
        return job

    add(_ingest, "csv policies quarantine")
    add(_ingest_inferred, "csv output quarantine")
    add(_validate, "policies quarantine")
    add(_upsert, "policies updates output quarantine")
    add(_dummies, "policies output")
    building = add(_build, "policies models name")
    building.add_argument("--seed", type=int, default=DEFAULT_SEED)
    building.add_argument("--test-share", type=float, default=TEST_FRACTION)
    building.add_argument("--depths", type=int, nargs="+", default=DEFAULT_GRID.depths)
    building.add_argument("--sizes", type=int, nargs="+", default=DEFAULT_GRID.sizes)
    building.add_argument("--numeric", nargs="+", default=(), choices=NUMERIC_FEATURES)
    building.add_argument(
        "--max-bins", type=int, help="bin numbers instead of trying every value"
    )
    building.add_argument("--unweighted", dest="weighted", action="store_false")
    building.add_argument(
        "--strict", action="store_true", help="fail if any row is unusable"
    )
    add(_retrain, "models name policies updates new-models new-name")
    add(_refresh, "models name policies new-models new-name")
    add(_backtest, "policies updates output")
    add(_predict, "models name records")
    add(_score, "models name table output")
    add(_score_requests, "models table output")
    add(_score_messages, "models name table output quarantine")
    add(_rescore, "models name policies updates output")
    keeping = add(_upkeep, "models name policies output")
    keeping.add_argument("--csv", help=_REQUIRED_OPTION_HELP["csv"])
    keeping.add_argument("--updates", help=_REQUIRED_OPTION_HELP["updates"])
    add(_serve, "models name source output", streams=True)
    add(_serve_latest, "models source output", streams=True)
    add(_monitor, "models source output", streams=True)
    add(_watch_deliveries, "landing output", streams=True)
    add(_track_rates, "policies source output", streams=True)
    querying = add(_query, "data")
    querying.add_argument(
        "query", choices=all_queries(), help="%(choices)s", metavar="name"
    )
    querying.add_argument("--output", help=_REQUIRED_OPTION_HELP["output"])
    querying.add_argument(
        "--replace", action="store_true", help="replace an existing result"
    )
    querying.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    given = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ratewood").setLevel(given.log_level)
    given.run(SparkSession.getActiveSession() or get_session(), given)
