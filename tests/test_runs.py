"""Tests for pipeline stages, the CLI, shared scratch directories and stream restarts. Salts are dummy test values."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from tabletwin import __main__ as command_line
from tabletwin.functions.masks import MissingSaltError
from tabletwin.plans.settings import Settings
from tabletwin.plans.synthesis import Synthesis
from tabletwin.runtime import scratch_dir, create_local_df
from tabletwin.sources import store
from tabletwin.streaming.monitors import FanoutMonitor, monitor_orphans
from tabletwin.streaming.privacy import with_parent_exists_flag
from tabletwin.streaming.replay import run_available_now, create_replay_session
from tabletwin.streaming.staging import keep_latest_per_key
from tests.support import assert_same_rows, frame, physical_plan, tuples


def test_cli_runs_each_stage_separately(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    monkeypatch.setenv("SYNTHETIC_DATA_SALT", "made-up-pepper")
    work_dir = tmp_path / "work"
    settings_file = tmp_path / "settings.json"
    settings = {
        "input_dir": str(tmp_path / "real"),
        "work_dir": str(work_dir),
        "thresholds": {"max_composite_key_size": 1},
        "column_types": {
            "exceptions": "exception_id string, kind string, status string, created date"
        },
        "tied_columns": {
            "accounts": [["line_of_business_name", "line_of_business_code"]]
        },
    }
    settings_file.write_text(json.dumps(settings))
    command_line.main(
        ["demo", settings["input_dir"], "--accounts", "60", "--exceptions", "80"]
    )
    for stage in ("ingest", "inspect", "setup", "train"):
        command_line.main([stage, str(settings_file)])
    rules = json.loads((work_dir / "privacy_rules.json").read_text())
    rules["columns"]["accounts"].append("client")
    (work_dir / "privacy_rules.json").write_text(json.dumps(rules))
    command_line.main(["generate", str(settings_file), "--scale", "2"])
    command_line.main(["validate", str(settings_file)])
    assert "Columns match; 0 orphan rows." in capsys.readouterr().out
    command_line.main(["assess", str(settings_file)])
    assert capsys.readouterr().out.count("family sizes") == 3
    assert len(json.loads((work_dir / "reports/scorecard.json").read_text())) == 22

    synthetic = {
        name: frame(df)
        for name, df in Synthesis(spark, Settings(str(work_dir)))
        .synthetic_tables()
        .items()
    }
    assert (
        len(synthetic["accounts"]) == 120
        and not synthetic["accounts"].client.str.startswith("CLIENT").any()
    )
    assert (
        len(
            synthetic["accounts"].groupby(
                ["line_of_business_name", "line_of_business_code"]
            )
        )
        == 4
    )
    assert list(synthetic["exceptions"].columns) == [
        "exception_id",
        "kind",
        "status",
        "created",
    ]
    assert not any(
        b"made-up-pepper" in path.read_bytes()
        for path in work_dir.rglob("*")
        if path.is_file()
    )


def test_missing_salt_fails_before_writing_output(spark, tmp_path, monkeypatch):
    monkeypatch.delenv("SYNTHETIC_DATA_SALT", raising=False)
    with pytest.raises(MissingSaltError, match="SYNTHETIC_DATA_SALT"):
        Synthesis(spark, Settings(str(tmp_path)), {"t": spark.range(3)}).run()
    assert not list(tmp_path.iterdir())


def test_scratch_dir_is_unique_and_under_checkpoint_dir(spark):
    assert scratch_dir(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))
    assert scratch_dir(spark, "x") != scratch_dir(spark, "x")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_dir_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(
        applicationId="elsewhere", master=master, getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_dir(SimpleNamespace(sparkContext=context, conf={}), "x")


class ParquetStreamSource:
    def __init__(self, spark, folder: Path, ddl: str):
        folder.mkdir()
        self.stream = spark.readStream.schema(ddl).parquet(str(folder))
        self.send = (
            lambda *rows: create_local_df(spark, rows, ddl)
            .write.mode("append")
            .parquet(str(folder))
        )


def test_batch_replay_after_crash_is_idempotent(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_PARTS", 2)
    source = ParquetStreamSource(
        spark, tmp_path / "in", "id int, version int, note string"
    )
    table = keep_latest_per_key(source.stream, "id", ["version"], str(tmp_path / "out"))
    source.send((1, 5, "new"), (2, 1, "only"))
    run_available_now(table.writer)

    def crash_after_commit(batch_df, batch_id):
        table.add(batch_df, batch_id)
        raise OSError("lost before the progress was saved")

    source.send((1, 4, "old"))
    with pytest.raises(Exception, match="lost before"):
        run_available_now(table.writer.foreachBatch(crash_after_commit))
    restarted = keep_latest_per_key(
        source.stream, "id", ["version"], str(tmp_path / "out")
    )
    source.send((1, 5, "new"), (3, None, None))
    run_available_now(restarted.writer)
    assert_same_rows(
        restarted.read(spark), [(1, 5, "new", 3), (2, 1, "only", 1), (3, None, None, 1)]
    )
    assert not (tmp_path / "out/progress/state").exists()


def test_fanout_monitor_does_not_double_count_replayed_batch(
    spark, tmp_path, monkeypatch
):
    source = ParquetStreamSource(spark, tmp_path / "in", "up int")
    original_commit = store.TableStore.commit
    monitor = FanoutMonitor(source.stream, ["up"], str(tmp_path / "out"))

    def crash_after_commit(*args):
        original_commit(*args)
        raise OSError("lost before the progress was saved")

    source.send((1,), (1,), (2,), (None,))
    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="lost before"
    ):
        patched.setattr(store.TableStore, "commit", crash_after_commit)
        run_available_now(monitor.writer)
    source.send((1,), (3,))
    run_available_now(monitor.writer)
    assert tuples(monitor.read(spark)) == [("up", 3, 5, 5 / 3, 1.0, 3)]


def test_compaction_does_not_rewrite_older_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_PARTS", 1)
    table = store.TableStore(spark, str(tmp_path))
    for i in range(7):
        table.commit(
            {
                "t": table.with_part(
                    "t", table.write("t", spark.range(i, i + 1)), lambda df: df
                )
            }
        )
    assert [part.level for part in table.parts["t"]] == [2, 1, 0]
    assert_same_rows(table.read("t"), tuples(spark.range(7)))


def test_parent_check_uses_broadcast_join_for_hot_keys(spark, as_if_large):
    skewed_df = spark.range(300).selectExpr("IF(id % 3 = 0, 0, id) AS account")
    flagged_df = with_parent_exists_flag(skewed_df, "account", spark.range(2), "known")
    assert "BroadcastHashJoin" in physical_plan(flagged_df)
    assert_same_rows(
        flagged_df, [(account, account < 2) for (account,) in tuples(skewed_df)]
    )


def test_shuffle_partition_override_applies_only_to_replay_session(spark, configure):
    configure({"spark.tabletwin.hotKeyRows": "7"})
    replay_session = create_replay_session(spark.range(3))
    assert [
        session.conf.get("spark.sql.shuffle.partitions")
        for session in (spark, replay_session)
    ] == ["4", "1"]
    assert replay_session.conf.get("spark.tabletwin.hotKeyRows") == "7"


def test_orphan_is_reported_until_parent_arrives(spark, tmp_path):
    children = ParquetStreamSource(spark, tmp_path / "c", "up int, name string")
    parents = ParquetStreamSource(spark, tmp_path / "p", "id bigint")
    orphans = monitor_orphans(
        children.stream, "up", parents.stream, "id", "name", str(tmp_path / "out")
    )
    children.send((1, "b"), (1, "a"), (2, "c"), (None, "d"))
    parents.send((2,))
    run_available_now(orphans.writer)
    assert tuples(orphans.read(spark).drop("has_parent")) == [(1, 2, "a")]
    parents.send((1,))
    children.send((2, "e"))
    run_available_now(orphans.writer)
    assert tuples(orphans.read(spark)) == []
