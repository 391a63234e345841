from __future__ import annotations

import inspect
import shutil

import pytest

from snowtrawl import cli
from snowtrawl.sources.store import Store
from snowtrawl.tables import FORWARD_EDGES, FRONTIER
from tests.support import (
    HMAC_KEY,
    channel,
    comment,
    fetch,
    message,
    peer,
    record,
    values,
)

COMMANDS_REQUIRING_SERVICE_OR_LAKE = (
    "relay",
    "import-state",
    "export-frontier",
    "compact",
    "sql",
)
COMMANDS_WITHOUT_COMMIT = ("run", "backfill", "rewrite", "file-messages")
COMMANDS_REQUIRING_PRIOR_RUN = ("stream-labels", "stream-profiles", "land")
COMMENT_STREAM_COMMANDS = ("stream-routes", "stream-labels", "stream-thumbnails")


@pytest.fixture
def call(workspace_with, tmp_path, monkeypatch):
    """Return a function that runs a CLI command on a small landed dataset with all required options set."""
    workspace = workspace_with(
        channels_to_query=[channel(1)],
        peer_directory=[peer(1)],
        channel_fetches=[fetch(1)],
        raw_messages=[message(1, 1)],
        video_comments=[comment("c", "text")],
        topic_records=[record("sync", 1, {"table": "Search-Runs", "results": 16})],
    )
    monkeypatch.setenv(cli.KEY_ENV_VAR, HMAC_KEY)

    def prepare_input_dir(table_name: str):
        input_dir = tmp_path / table_name
        input_dir.mkdir(exist_ok=True)
        shutil.copy(f"{workspace.landed.root}/{table_name}.parquet", input_dir)
        return input_dir

    def run_command(command: str, **overrides) -> Store:
        options = {
            "landed": workspace.landed.root,
            "store": workspace.store.folder.path,
            "vault": tmp_path / "vault",
            "source": prepare_input_dir("topic_records"),
            "inbox": prepare_input_dir(
                "video_comments"
                if command in COMMENT_STREAM_COMMANDS
                else "raw_messages"
            ),
            "owner": "me",
            "name": "test",
            "as_of": "2025-01-01",
            "train_before": "2024-09-01T02:00+02:00",
            "interval": 0,
            "months_per_step": 6,
            **overrides,
        }
        command_params = inspect.signature(cli.COMMANDS[command]).parameters
        cli.main(
            [
                command,
                *(
                    f"--{name.replace('_', '-')}={options[name]}"
                    for name in options
                    if name in command_params
                ),
            ]
        )
        return workspace.store

    return run_command


@pytest.mark.parametrize(
    "command",
    sorted(
        set(cli.COMMANDS)
        - {
            *COMMANDS_REQUIRING_SERVICE_OR_LAKE,
            *COMMANDS_REQUIRING_PRIOR_RUN,
            *COMMANDS_WITHOUT_COMMIT,
        }
    ),
)
def test_job_command_commits_run(call, command):
    assert call(command).runs()


def test_stream_labels_uses_saved_classifier(call):
    call("classify-comments")
    assert call("stream-labels").has_run("label-comments-0")


def test_stream_profiles_uses_saved_language_model(call):
    call("detect-languages")
    assert call("stream-profiles").has_run("profile-channels-0")


def test_streamed_messages_can_be_landed(call):
    call("stream-messages")
    assert call("land").has_run("land-collected-0")


def test_fetched_messages_are_partitioned_by_month(call, tmp_path):
    call(
        "file-messages",
        fetched=tmp_path / "raw_messages",
        destination=tmp_path / "filed",
    )
    assert (tmp_path / "filed/raw_messages.parquet/fetch_month=2024-06-01").is_dir()


def test_backfill_is_noop_without_pending_work(call):
    assert not call("backfill").runs()


def test_streamed_records_can_be_compacted_and_queried(call, capsys):
    call("stream-lake")
    call("compact", table="search-runs")
    assert (
        call("rewrite", cluster_by="results").read_document(
            "lake_rewrites/search-runs"
        )["after"]["nr_files"]
        == 1
    )
    call("sql", statement="SELECT results + 1 FROM `search-runs`")
    stdout = capsys.readouterr().out
    assert "files_after=1" in stdout
    assert "17|" in stdout


def test_job_outputs_can_be_queried_by_name(call, capsys):
    call("rescore")
    call("sql", statement="SELECT access_hash + 1 FROM channels_to_query")
    assert "11|" in capsys.readouterr().out


def test_predefined_query_writes_result(spark, call, tmp_path):
    call("run", query="top_priority_channel", output=tmp_path / "result")
    assert values(spark.read.parquet(str(tmp_path / "result")), "id") == [1]


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_help_prints_command_docstring(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    stdout = capsys.readouterr().out
    assert cli.COMMANDS[command].__doc__ in stdout
    assert ("top_priority_channel" in stdout) == (command == "run")


def test_pseudonymising_commands_require_hmac_key(call, monkeypatch):
    monkeypatch.delenv(cli.KEY_ENV_VAR)
    with pytest.raises(SystemExit, match=cli.KEY_ENV_VAR):
        call("collect")
