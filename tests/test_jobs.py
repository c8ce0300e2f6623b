"""Tests for batch job outputs, failure recovery and idempotency."""

import json
import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ratewood import cli
from ratewood.jobs import backtest, build, ingest, maintain, score, upkeep
from ratewood.models.store import ModelFolder, ModelNotFoundError
from ratewood.models.training import ForestSettings
from ratewood.models.tuning import Grid
from ratewood.operators import joins
from ratewood.operators.history import get_current_policies
from ratewood.operators.prepare import MissingColumnError
from ratewood.plans import loading_sql, scoring_sql
from ratewood.plans.dataset import Dataset
from ratewood.schema import POLICY_COLUMNS, UPDATE_SCHEMA
from ratewood.sources import csv_files, inferred_tables, publishing
from ratewood.sources.tables import read_table, table_exists, write_table
from ratewood.streaming.cell_rates import track_cell_rates
from ratewood.streaming.deliveries import ingest_deliveries
from ratewood.workspace import session_settings, stage
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    make_policies_df,
    stop_before_publishing,
    make_df,
)

HEADER = ",".join(POLICY_COLUMNS)
SMALL_GRID = Grid(depths=(1, 3), sizes=(4,))


@pytest.fixture
def data(spark, odd_data):
    return Dataset(spark, odd_data)


@pytest.fixture
def at(tmp_path):
    return lambda name: str(tmp_path / name)


@pytest.fixture
def update_batches(data, at):
    """Write the updates as overlapping, out-of-order batches and return their paths."""
    for i, predicate in enumerate(
        ["update_id % 3 = 0", "update_id % 3 > 0", "update_id < 50"]
    ):
        write_table(data.updates().where(predicate), at(f"updates{i}"))
    return [at(f"updates{i}") for i in range(3)]


def write_delivery_file(path, n_rows):
    fixed_fields = "5,0,20,100,B12,Regular,9,R82"
    lines = [f"{i},{i % 2},0.5,{'AD'[i % 2]},{fixed_fields}" for i in range(n_rows)]
    # The last line is deliberately malformed so that it gets rejected.
    path.write_text("\n".join([HEADER, *lines, "not,a,number"]))
    return str(path)


def test_ingest_is_idempotent_and_recovers_from_interruption(spark, tmp_path, at):
    first_csv = write_delivery_file(tmp_path / "a.csv", 3)
    second_csv = write_delivery_file(tmp_path / "b.csv", 5)
    with stop_before_publishing(at("policies")), pytest.raises(Stopped):
        ingest.ingest_if_absent(spark, second_csv, at("policies"), at("rejected"))

    assert ingest.ingest_if_absent(spark, first_csv, at("policies"), at("rejected"))
    assert not ingest.ingest_if_absent(
        spark, second_csv, at("policies"), at("rejected")
    )

    stored_df = read_table(spark, at("policies")).select("row_no", "idpol")
    assert_same_rows(stored_df, [(0, 0), (1, 1), (2, 2)])
    expected_rejected = [("a.csv", 5, "bad_number", "idpol", "not,a,number")]
    assert_same_rows(read_table(spark, at("rejected")), expected_rejected)


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_file_ingest_matches_sql_rows_and_row_numbers(
    spark, data, tmp_path, at, monkeypatch, broadcast_bytes
):
    (tmp_path / "csv").mkdir()
    lines = (
        ingest.read_deliveries(spark, data.deliveries).toPandas().sort_values("line_no")
    )
    for i, (_, file_lines) in enumerate(lines.groupby("file_name")):
        (tmp_path / "csv" / f"{i:03d}").write_bytes(
            "\n".join([*file_lines.line, ""]).encode()
        )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        ingest.ingest_if_absent(spark, at("csv"), at("t"), at("q"))

    assert_matches_sql(
        read_table(spark, at("t")), loading_sql.INGESTED_POLICIES, data.folder
    )
    rejected_sql = f"SELECT reason, line FROM ({loading_sql.REJECTED_LINES})"
    assert_matches_sql(
        read_table(spark, at("q")).select("reason", "line"), rejected_sql, data.folder
    )


def test_files_are_staged_once_without_shuffle(spark, tmp_path):
    plans = []

    def capture_plan_and_stage(df):
        plans.append(get_physical_plan(df))
        return stage(df)

    records_df, _ = ingest.load_deliveries(
        spark, write_delivery_file(tmp_path / "a.csv", 9), capture_plan_and_stage
    )
    plans.append(get_physical_plan(csv_files.number_records(records_df, "row_no")))
    assert len(plans) == 2 and not any("+- Exchange" in plan for plan in plans)


def test_hidden_files_are_reported(spark, tmp_path, at):
    (tmp_path / "csv" / "later").mkdir(parents=True)
    for name in "a.csv", "_b.csv", "later/.c.csv", "_SUCCESS":
        write_delivery_file(tmp_path / "csv" / name, 1)

    ingest.ingest_if_absent(spark, at("csv"), at("t"), at("q"))
    ingest_deliveries(spark, at("csv"), at("streamed")).awaitTermination()

    for report_path in at("q"), at("streamed/skipped"):
        skipped_df = (
            read_table(spark, report_path)
            .where("reason = 'hidden_name'")
            .select("file_name")
        )
        assert_same_rows(skipped_df, [("_b.csv",), ("later/.c.csv",)])
    with pytest.raises(ValueError, match="begins with"):
        ingest.ingest_if_absent(spark, at("csv/_b.csv"), at("other"), at("q"))


def test_ingest_inferred_is_idempotent_and_infers_schema_per_file(spark, tmp_path, at):
    (tmp_path / "csv").mkdir()
    # The lines with an unmatched quote and an extra field are deliberately malformed.
    (tmp_path / "csv" / "a.csv").write_text(
        'id,x,x,note\n1, 2,3,NA\n\n"\n1,2,3,4,5\n+7,,a,"b,c"\n'
    )
    (tmp_path / "csv" / "b.csv").write_text("only\n")
    with stop_before_publishing(at("store/rows")), pytest.raises(Stopped):
        ingest.ingest_inferred(
            spark, write_delivery_file(tmp_path / "c.csv", 2), at("store"), at("q")
        )

    assert ingest.ingest_inferred(spark, at("csv"), at("store"), at("q"))
    assert not ingest.ingest_inferred(spark, at("c.csv"), at("store"), at("q"))

    a_df, b_df = (
        inferred_tables.read_file(spark, at("store"), name)
        for name in ("a.csv", "b.csv")
    )
    assert a_df.dtypes[1:] == [
        ("id", "bigint"),
        ("x", "double"),
        ("x", "string"),
        ("note", "string"),
    ]
    assert_same_rows(a_df, [(0, 1, 2.0, "3", None), (1, 7, None, "a", "b,c")])
    assert (
        b_df.dtypes == [("row_index", "bigint"), ("only", "string")] and b_df.isEmpty()
    )
    rejected_df = read_table(spark, at("q")).drop("line")
    assert_same_rows(
        rejected_df, [("a.csv", 4, "broken_quoting"), ("a.csv", 5, "surplus_fields")]
    )


def test_cli_ingest_build_score_and_predict(spark, tmp_path, at, capsys):
    def run_cli(job, **options):
        cli.main([job, *(arg for key in options for arg in (f"--{key}", options[key]))])

    model_options = {"models": at("models"), "name": "first"}
    record = {"Area": "D", "VehBrand": "B12", "VehGas": "Regular", "Region": "R82"}
    run_cli(
        "ingest",
        csv=write_delivery_file(tmp_path / "a.csv", 80),
        policies=at("p"),
        quarantine=at("q"),
    )
    run_cli("build", policies=at("p"), depths="2", sizes="5", **model_options)
    run_cli("score", table=at("p"), output=at("scored"), **model_options)
    run_cli("predict", records=json.dumps([record]), **model_options)

    assert json.loads(capsys.readouterr().out.splitlines()[-1])["prediction"] == 2
    assert (
        read_table(spark, at("scored")).where("prediction = claimnb / exposure").count()
        == 80
    )


def test_cli_refresh_retrain_and_query(spark, data, tmp_path, at):
    shared_options = {
        "models": data.location("saved_models"),
        "trees": data.location("model_trees"),
        "name": "freq_v2",
        "policies": data.location("policies"),
        "new-models": at("models"),
    }
    (tmp_path / "shared").write_text(
        "\n".join(f"--{key}={shared_options[key]}" for key in shared_options)
    )
    updates_path = data.location("policy_updates")

    cli.main(["refresh", f"@{at('shared')}", "--new-name", "refreshed"])
    cli.main(
        [
            "retrain",
            f"@{at('shared')}",
            "--new-name",
            "retrained",
            "--updates",
            updates_path,
        ]
    )
    cli.main(
        ["query", "preview_rows", "--data", data.folder, "--output", at("preview")]
    )

    saved_models = ModelFolder(spark, at("models")).load_all()
    assert {name: saved_models[name].trees.count() for name in saved_models} == {
        "refreshed": 7,
        "retrained": 7,
    }
    assert_matches_sql(
        read_table(spark, at("preview")), loading_sql.FIRST_POLICIES, data.folder
    )


def test_holdout_rows_do_not_leak_into_saved_model(spark, data, at):
    first_build = build.build_model(
        spark, data.location("policies"), at("m"), "a", grid=SMALL_GRID
    )
    altered_df = first_build.trial.rows.withColumns(
        {
            "claimnb": F.expr("if(is_test, 7, claimnb)"),
            "area": F.expr("if(is_test, 'Z', area)"),
        }
    )
    write_table(altered_df, at("altered"))

    second_build = build.build_model(
        spark, at("altered"), at("m"), "b", grid=SMALL_GRID
    )

    saved_model = ModelFolder(spark, at("m")).load("b")
    assert saved_model.encoder.levels == first_build.forest.encoder.levels
    assert sorted(saved_model.trees.collect()) == sorted(
        first_build.forest.trees.collect()
    )
    assert second_build.trial.test_r2["prediction"] < 0
    assert first_build.trial.n_unusable == data.policies().count() - altered_df.count()


def test_builds_model_from_jdbc_table_without_row_numbers(spark, data, at):
    jdbc_table = "jdbc:derby:memory:tests;create=true#training"
    write_table(data.policies().drop("row_no"), jdbc_table)
    result = build.build_model(spark, jdbc_table, at("m"), "a", grid=SMALL_GRID)
    n_rows, n_test = result.trial.rows.selectExpr(
        "count(*)", "count_if(is_test)"
    ).first()
    assert n_test == -(-n_rows // 5)


def test_scoring_fails_before_writing_and_overwrites_on_rerun(spark, data, at):
    policies_path = data.location("policies")
    write_table(data.policies().drop("region"), at("partial"))
    with pytest.raises(ModelNotFoundError):
        score.score_table(spark, data.models, "absent", policies_path, at("out"))
    with pytest.raises(MissingColumnError, match="region"):
        score.score_table(spark, data.models, "freq_v3", at("partial"), at("out"))
    assert not table_exists(spark, at("out"))

    for _ in range(2):
        result = score.score_table(
            spark, data.models, "freq_v3", policies_path, at("out")
        )

    assert result.n_rows == data.policies().count()
    assert result.n_unscored == result.rows.where("prediction IS NULL").count() > 0


def test_validation_quarantines_invalid_rows_with_failed_rules(spark, data, at):
    summary_df = maintain.validate_policies(spark, data.location("policies"), at("q"))
    quarantine_df = read_table(spark, at("q"))
    rule_counts_df = (
        quarantine_df.select(F.explode("broken_rules").alias("rule"))
        .groupBy("rule")
        .count()
    )
    assert quarantine_df.columns == [*data.policies().columns, "broken_rules"]
    assert_same_rows(rule_counts_df, summary_df.select("rule", "n_failed"))


def test_interrupted_incremental_upsert_matches_full_merge(
    spark, data, at, update_batches
):
    def upsert(updates_path):
        return maintain.upsert_policies(
            spark, data.location("policies"), updates_path, at("t"), at("q")
        )

    rows_before = upsert(update_batches[0]).collect()
    with stop_before_publishing(at("t")), pytest.raises(Stopped):
        upsert(update_batches[1])
    assert_same_rows(read_table(spark, at("t")), rows_before)
    upsert(update_batches[1])
    versions_before = [list(publishing.list_versions(spark, at(name))) for name in "tq"]

    merged_df = upsert(update_batches[2])

    assert [
        list(publishing.list_versions(spark, at(name))) for name in "tq"
    ] == versions_before
    assert_matches_sql(
        merged_df.drop("updated_at"), loading_sql.MERGED_POLICIES, data.folder
    )
    null_key_dfs = [
        df.where("idpol IS NULL").distinct() for df in (data.policies(), data.updates())
    ]
    assert read_table(spark, at("q")).count() == sum(df.count() for df in null_key_dfs)


def test_incremental_rescoring_matches_full_rescoring(spark, data, at, update_batches):
    forest = data.model_in_service()
    for updates_path in update_batches:
        changes_df = score.rescore_updated(
            spark, forest, data.location("policies"), updates_path, at("t")
        )

    assert changes_df.isEmpty()
    assert len(list(publishing.list_versions(spark, at("t")))) == 3
    expected_df = forest.predict(
        get_current_policies(data.policies(), data.updates()), "null"
    )
    columns = ["idpol", "area", "prediction"]
    assert_same_rows(
        read_table(spark, at("t")).select(columns), expected_df.select(columns)
    )


def test_replacing_model_under_same_name_rescores_all_policies(
    spark, data, at, update_batches
):
    model_store = ModelFolder(spark, at("m"))
    policies_path = data.location("policies")
    for name, updates_path in zip(
        ["freq_v2", "freq_v3", "freq_v3"], update_batches, strict=True
    ):
        model_store.save("live", data.models.load(name))
        score.rescore_updated(
            spark, model_store.load("live"), policies_path, updates_path, at("t")
        )

    assert len(list(publishing.list_versions(spark, at("t")))) == 4
    current_df = get_current_policies(data.policies(), data.updates())
    expected_df = (
        data.model_in_service()
        .predict(current_df, "null")
        .select("idpol", "prediction")
    )
    assert_same_rows(
        read_table(spark, at("t")).select("idpol", "prediction"), expected_df
    )


def test_jobs_accept_upstream_job_outputs(spark, data, tmp_path, at):
    (tmp_path / "csv").mkdir()
    updates_path = data.location("policy_updates")
    model = data.model_in_service()
    ingest.ingest_if_absent(
        spark,
        write_delivery_file(tmp_path / "csv" / "a.csv", 9),
        at("loaded"),
        at("q1"),
    )
    ingest_deliveries(spark, at("csv"), at("streamed")).awaitTermination()
    streamed_path = at("streamed/policies")
    assert_same_rows(
        ingest.read_policies(spark, streamed_path), read_table(spark, at("loaded"))
    )

    merged_df = maintain.upsert_policies(
        spark, streamed_path, updates_path, at("merged"), at("q2")
    )
    summary_df = maintain.validate_policies(spark, at("merged"), at("q3"))
    changes_df = score.rescore_updated(
        spark, model, at("merged"), updates_path, at("scored")
    )
    track_cell_rates(spark, at("merged"), updates_path, at("rates")).awaitTermination()

    assert (
        summary_df.first().n_checked
        == merged_df.count()
        == read_table(spark, at("scored")).count()
    )
    assert (
        changes_df.isEmpty() and not read_table(spark, at("rates/cell_rates")).isEmpty()
    )


def test_interrupted_incremental_refresh_matches_full_refresh(
    spark, data, at, update_batches
):
    def refresh(model_name, **inputs):
        policies_path = data.location("policies")
        return upkeep.refresh_portfolio(
            spark, data.models, model_name, policies_path, at("out"), **inputs
        )

    rows_before = refresh("freq_v2", updates=update_batches[1]).scored.rows.collect()
    remaining_inputs = {"deliveries": data.deliveries, "updates": update_batches[0]}
    with stop_before_publishing(at("out/scored")), pytest.raises(Stopped):
        refresh("freq_v3", **remaining_inputs)
    assert_same_rows(read_table(spark, at("out/scored")), rows_before)

    scored, summary_df = refresh("freq_v3", **remaining_inputs)

    assert_matches_sql(scored.rows, scoring_sql.REFRESHED_PORTFOLIO, data.folder)
    rejected_df = read_table(spark, at("out/rejected_lines"))
    assert_matches_sql(rejected_df, loading_sql.REJECTED_LINES, data.folder)
    assert summary_df.where("rule LIKE 'idpol%' AND n_failed > 0").isEmpty()
    assert {
        row.idpol for row in read_table(spark, at("out/unidentified")).collect()
    } == {None}


def test_scoring_preserves_input_column_named_status(spark, data, at):
    write_table(data.policies().withColumn("Status", F.lit("lapsed")), at("in"))
    scored_df = score.score_table(
        spark, data.models, "freq_v3", at("in"), at("out")
    ).rows
    statuses_df = scored_df.select("input_Status", "status").distinct()
    assert_same_rows(statuses_df, [("lapsed", "ok"), ("lapsed", "unseen_level")])


def test_malformed_payloads_are_quarantined_with_message_ids(spark, data, at):
    messages_path = data.location("request_messages")
    score.score_message_table(
        spark, data.models, "freq_v3", messages_path, at("out"), at("q")
    )
    expected_sql = f"""WITH {loading_sql.PARSED_MESSAGES} SELECT message_id, payload
        FROM request_messages JOIN messages USING (message_id) WHERE NOT is_good"""
    assert_matches_sql(read_table(spark, at("q")), expected_sql, data.folder)


def test_backtest_trains_only_on_versions_from_earlier_months(spark):
    versions = [
        (1, 1, 2),
        (1, 1, 3),
        (2, 2, 5),
        (2, 1, 7),
        (2, 2, -1),
        (4, 3, 0),
        (4, 4, 14),
    ]
    updates = [
        {
            "update_id": i,
            "updated_at": datetime(2025, month, 1),
            "idpol": idpol,
            "claimnb": claims,
        }
        for i, (month, idpol, claims) in enumerate(versions)
    ]
    updates = make_df(spark, UPDATE_SCHEMA, updates * 2)
    settings = ForestSettings.single_tree(1)

    predictions_df, scores = backtest.backtest_monthly(
        make_policies_df(spark, []), updates, settings
    )

    january, february, april = (date(2025, month, 1) for month in (1, 2, 4))
    expected = [(1, january, 0, 2.0, None), (2, february, 1, 5.0, 3.0)]
    assert_same_rows(
        predictions_df, [*expected, (3, april, 1, 0.0, 7.0), (4, april, 1, 14.0, 7.0)]
    )
    assert scores == pytest.approx(
        {january: math.nan, february: math.nan, april: 0}, nan_ok=True
    )
