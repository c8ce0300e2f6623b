"""Check that streams match batch results regardless of micro-batching, input order or restarts."""

import contextlib
import time
from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ratewood.jobs.ingest import read_deliveries
from ratewood.models.store import ModelFolder, ModelNotFoundError
from ratewood.plans import loading_sql, streams_sql
from ratewood.plans.dataset import Dataset
from ratewood.schema import POLICY_COLUMNS, REQUEST_SCHEMA, UPDATE_SCHEMA
from ratewood.sources import publishing
from ratewood.sources.publishing import Batch
from ratewood.sources.tables import read_table, table_exists, write_batch, write_table
from ratewood.streaming import cell_rates, deliveries, runner, scoring
from ratewood.streaming.runner import Pace
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    make_policies_df,
    stop_before_publishing,
    make_df,
)

ONE_FILE_PER_TRIGGER = Pace(max_files=1)


@pytest.fixture
def data(spark, odd_data):
    return Dataset(spark, odd_data)


@pytest.fixture
def source(tmp_path):
    (tmp_path / "source").mkdir()
    return str(tmp_path / "source")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def append_to_source(df, source):
    df.coalesce(1).write.parquet(source, mode="append")


def run_with_restarts(df, source, start_query, failure_path):
    """Stream three arbitrary chunks, failing once just before and once just after a commit."""
    chunked_df = df.withColumn("piece", F.monotonically_increasing_id() % 3)
    for i in range(3):
        append_to_source(chunked_df.where(F.col("piece") == i).drop("piece"), source)
        if i < 2:
            injected_failure = stop_before_publishing(
                f"{failure_path}/_published/{i + 1:08d}", after=i == 1
            )
            with injected_failure, pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                start_query().awaitTermination()
    for _ in range(2):
        start_query().awaitTermination()


def test_each_row_is_scored_exactly_once(spark, data, source, output):
    def start_query():
        return scoring.serve_model(spark, data.models, "freq_v3", source, output)

    run_with_restarts(data.requests(), source, start_query, output)
    assert_matches_sql(
        read_table(spark, output), streams_sql.STREAMED_ANSWERS, data.folder
    )


@pytest.mark.parametrize("job", ["serve", "serve latest", "monitor", "track rates"])
def test_stream_reads_versioned_table_and_writes_to_existing_sink(
    spark, data, source, output, job
):
    tracks_rates = job == "track rates"
    df, key = (
        (data.updates(), "update_id")
        if tracks_rates
        else (data.requests(), "request_id")
    )
    result_path = f"{output}/cell_rates" if tracks_rates else output
    ignored_df = df.withColumn(key, F.lit(10**12))
    write_table(ignored_df, source)
    write_table(df.where(f"{key} % 2 = 0"), source, replace=True)
    with stop_before_publishing(source), pytest.raises(Stopped):
        write_table(ignored_df, source, replace=True)
    write_batch(df.where(f"{key} % 2 != 0"), source, Batch("feed", 1))
    start_query, sql = {
        "serve": (
            partial(scoring.serve_model, model_name="freq_v3"),
            streams_sql.STREAMED_ANSWERS,
        ),
        "serve latest": (
            scoring.serve_latest_model,
            streams_sql.ANSWERS_BY_LATEST_MODEL,
        ),
        "monitor": (scoring.monitor_scoring, streams_sql.DAILY_SCORING_FIGURES),
        "track rates": (cell_rates.track_cell_rates, streams_sql.CURRENT_CELL_RATES),
    }[job]
    empty_df = spark.createDataFrame(
        connect_duckdb(data.folder).sql(sql).to_arrow_table()
    ).limit(0)
    for _ in range(3):
        write_table(empty_df, result_path, replace=True)

    static_input = data.location("policies") if tracks_rates else data.models
    start_query(spark, static_input, source=source, output=output).awaitTermination()

    assert_matches_sql(
        read_table(spark, result_path).drop("prediction_sum"), sql, data.folder
    )


def test_running_stream_picks_up_new_table_versions(spark, data, source, output):
    def get_scored_ids():
        rows = (
            read_table(spark, output).collect() if table_exists(spark, output) else []
        )
        return sorted(row.request_id for row in rows)

    query = scoring.serve_model(
        spark, data.models, "freq_v3", source, output, Pace("1 second")
    )
    try:
        for request_id in range(3):
            request_df = make_df(spark, REQUEST_SCHEMA, [{"request_id": request_id}])
            write_table(request_df, source, replace=True)
            deadline = time.monotonic() + 120
            while request_id not in get_scored_ids() and time.monotonic() < deadline:
                query.processAllAvailable()
    finally:
        query.stop()
    assert get_scored_ids() == [0, 1, 2]


def test_backlog_is_split_into_micro_batches(spark, data, source, output, monkeypatch):
    monkeypatch.setattr(runner, "BATCH_BYTES_PER_CORE", 1)
    data.requests().repartition(3).write.parquet(source, mode="append")
    scoring.serve_model(
        spark, data.models, "freq_v3", source, output
    ).awaitTermination()
    assert len(publishing.get_live_versions(spark, output)) == 3
    assert_matches_sql(
        read_table(spark, output), streams_sql.STREAMED_ANSWERS, data.folder
    )


def test_serving_missing_model_fails_at_startup(spark, data, source, output):
    with pytest.raises(ModelNotFoundError):
        scoring.serve_model(spark, data.models, "absent", source, output)


def test_redelivered_requests_are_deduplicated_across_batches(
    spark, data, source, output
):
    def start_query():
        return scoring.serve_latest_model(spark, data.models, source, output)

    run_with_restarts(data.requests(), source, start_query, output)
    assert_matches_sql(
        read_table(spark, output), streams_sql.ANSWERS_BY_LATEST_MODEL, data.folder
    )


def test_daily_metrics_count_each_request_once(spark, data, source, output):
    def start_query():
        return scoring.monitor_scoring(spark, data.models, source, output)

    run_with_restarts(data.requests(), source, start_query, output)
    metrics_df = read_table(spark, output).drop("prediction_sum")
    assert_matches_sql(metrics_df, streams_sql.DAILY_SCORING_FIGURES, data.folder)


def test_running_stream_picks_up_new_model(spark, data, source, output, tmp_path):
    model_store = ModelFolder(spark, str(tmp_path / "models"))

    def submit_and_get_model_used(request_id, month):
        request = {"request_id": request_id, "received_at": datetime(2025, month, 15)}
        append_to_source(make_df(spark, REQUEST_SCHEMA, [request]), source)
        deadline = time.monotonic() + 120
        while time.monotonic() < deadline:
            query.processAllAvailable()
            with contextlib.suppress(FileNotFoundError):
                if (
                    result := read_table(spark, output)
                    .where(F.col("request_id") == request_id)
                    .first()
                ):
                    return result.model_used
        raise TimeoutError

    query = scoring.serve_latest_model(
        spark, model_store, source, output, Pace("200 milliseconds")
    )
    try:
        assert submit_and_get_model_used(1, month=6) is None
        model_store.save("old", data.models.load("freq_v2"), datetime(2025, 1, 1))
        model_store.save("new", data.models.load("freq_v1"), datetime(2025, 5, 1))
        assert [
            submit_and_get_model_used(2, month=6),
            submit_and_get_model_used(3, month=2),
        ] == ["new", "old"]
    finally:
        query.stop()


@pytest.mark.parametrize("stop_at", ["versions", "cell_totals"])
def test_cell_rates_reflect_policy_updates(
    spark, data, source, output, monkeypatch, stop_at
):
    def start_query():
        return cell_rates.track_cell_rates(
            spark, data.location("policies"), source, output
        )

    monkeypatch.setattr(cell_rates, "BATCHES_PER_SNAPSHOT", 2)
    run_with_restarts(data.updates(), source, start_query, f"{output}/{stop_at}")

    rates_df = read_table(spark, f"{output}/cell_rates")
    current_policies_df = cell_rates.read_current_policies(spark, output).drop(
        "updated_at"
    )
    assert_matches_sql(rates_df, streams_sql.CURRENT_CELL_RATES, data.folder)
    assert_matches_sql(current_policies_df, loading_sql.MERGED_POLICIES, data.folder)
    quarantined_df = read_table(spark, f"{output}/quarantine")
    assert_same_rows(quarantined_df, data.updates().where("idpol IS NULL"))


def test_correcting_huge_exposure_leaves_no_rounding_error(
    spark, source, output, tmp_path
):
    policies_path = str(tmp_path / "policies")
    write_table(make_policies_df(spark, [{"exposure": 0.3}, {}]), policies_path)
    for update_id, exposure in enumerate([1e20, 0.5]):
        update = {
            "update_id": update_id,
            "updated_at": datetime(2025, 1, 1),
            "exposure": exposure,
        }
        append_to_source(make_df(spark, UPDATE_SCHEMA, [update | {"idpol": 1}]), source)

    query = cell_rates.track_cell_rates(
        spark, policies_path, source, output, ONE_FILE_PER_TRIGGER
    )
    query.awaitTermination()

    assert read_table(spark, f"{output}/cell_rates").first().exposure == pytest.approx(
        0.8
    )


def test_each_delivery_is_ingested_exactly_once(spark, data, source, output, tmp_path):
    lines_pdf = (
        read_deliveries(spark, data.deliveries).toPandas().sort_values("line_no")
    )
    for i, (name, file_pdf) in enumerate(lines_pdf.groupby("file_name")):
        (
            tmp_path / "source" / f"{i} {name.encode('ascii', 'ignore').decode()}"
        ).write_bytes("".join(f"{line}\n" for line in file_pdf.line).encode())
        if i == 3:
            with stop_before_publishing(f"{output}/ledger"), pytest.raises(
                StreamingQueryException
            ):
                deliveries.ingest_deliveries(spark, source, output).awaitTermination()

    deliveries.ingest_deliveries(
        spark, source, output, Pace(max_files=3)
    ).awaitTermination()

    policies_df, ledger_df = (
        read_table(spark, f"{output}/{name}") for name in ("policies", "ledger")
    )
    policies_sql = f"SELECT * EXCLUDE (row_no) FROM ({loading_sql.INGESTED_POLICIES})"
    assert_matches_sql(policies_df.select(*POLICY_COLUMNS), policies_sql, data.folder)
    rejected_df = read_table(spark, f"{output}/quarantine").select("reason", "line")
    rejected_sql = f"SELECT reason, line FROM ({loading_sql.REJECTED_LINES})"
    assert_matches_sql(rejected_df, rejected_sql, data.folder)
    assert ledger_df.count() == lines_pdf.file_name.nunique()
    loaded_totals_df = policies_df.groupBy("file_name").agg(
        F.count("*"), F.sum("claimnb"), F.sum("exposure")
    )
    assert_same_rows(
        ledger_df.where("n_loaded > 0").drop("n_rejected"), loaded_totals_df.fillna(0)
    )
    rejected_counts_df = (
        read_table(spark, f"{output}/quarantine").groupBy("file_name").count()
    )
    assert_same_rows(
        ledger_df.where("n_rejected > 0").select("file_name", "n_rejected"),
        rejected_counts_df,
    )
