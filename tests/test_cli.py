"""End-to-end CLI tests, from initial data import to report publishing."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from musterbook import Tables
from musterbook.cli import main
from musterbook.streaming.registry import open_live_table
from tests.support import (
    at,
    to_multiset,
    make_export_text,
    make_roster_row,
    make_poll_row,
    make_server_row,
    sighting,
    size,
    values,
    write_files,
    write_tables,
)


def test_list_describes_every_job(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions["poll_gaps"] == "Collection outages per server."


def test_settings_are_parsed_by_type(spark, folder, awkward_dir):
    main(
        f"run game_popularity --tables {awkward_dir} --set count=2 --output {folder}/top".split()
    )
    assert values(spark.read.parquet(f"{folder}/top"), "place") == [1, 2]


@pytest.mark.parametrize("setting", ["colour=red", "as_of=tomorrow", "as_of"])
def test_rejects_invalid_setting(folder, setting):
    with pytest.raises(SystemExit):
        main(["run", "overlap_report", "--tables", folder, "--set", setting])


def test_filter_options_are_applied_as_selection(spark, folder):
    rows = [sighting("04-01"), sighting("04-02"), sighting("04-02", server="other")]
    table_dir = write_tables(f"{folder}/given", voice_users=rows)
    filters = "--set first_date=2025-04-02 --set server_ids=away,home"
    main(
        f"run hourly_online --tables {table_dir} {filters} --output {folder}/found".split()
    )
    assert to_multiset(spark.read.parquet(f"{folder}/found")) == to_multiset(
        [("away", at("04-02"), 1)]
    )


def test_settings_file_supplies_required_job_parameters(spark, folder, monkeypatch):
    monkeypatch.setattr("musterbook.settings._in_force", {})
    rows = [make_roster_row("04-05", server, server) for server in "123"]
    command = f"run home_role_holders --tables {write_tables(folder, user_guild=rows)}"
    with pytest.raises(SystemExit):
        main(command.split())
    write_files(
        folder, {"site.toml": 'home_id = "1"\n[home_role_holders]\nhome_id = "2"\n'}
    )
    for home_id, options in {"2": "", "3": "--set home_id=3"}.items():
        main(
            f"{command} --settings {folder}/site.toml {options} --output {folder}/{home_id}".split()
        )
        assert values(spark.read.parquet(f"{folder}/{home_id}"), "user_id") == [home_id]


def test_as_of_date_defaults_to_today(spark, folder, monkeypatch):
    monkeypatch.setattr("musterbook.settings._in_force", {})
    rows = [sighting("04-06"), sighting(datetime.now() - timedelta(days=2), "recent")]
    table_dir = write_tables(folder, voice_users=rows)
    main(
        f"run member_voice_digest --tables {table_dir} --output {folder}/found".split()
    )
    assert values(spark.read.parquet(f"{folder}/found"), "user_id") == ["recent"]


def test_sql_parameter_binding_prevents_injection(spark, folder, awkward_dir):
    query_path = Path(folder, "query.sql")
    query_path.write_text(
        "SELECT count(*) AS n, :id AS id FROM user_guild WHERE user_id = :id;\n"
    )
    # Synthetic SQL injection payload for this test.
    payload = "x' OR '1' = '1"
    options = [
        "--tables",
        awkward_dir,
        "--set",
        f"id={payload}",
        "--output",
        f"{folder}/result",
    ]
    main(["sql", str(query_path), *options])
    assert to_multiset(spark.read.parquet(f"{folder}/result")) == to_multiset(
        [(0, payload)]
    )


def test_daily_pipeline_end_to_end(spark, folder, caplog):
    source_dir = write_tables(
        f"{folder}/given",
        server_full_info=[make_server_row("2")],
        server_info=[size("04-06", 100)],
    )
    poll_json = json.dumps(make_poll_row(member_count=50), default=str)
    landing_dir = write_files(f"{folder}/landing", {"a.json": poll_json})
    export_files = {
        "m-1-a.txt": make_export_text("ann"),
        "m-2-a.txt": make_export_text("ann"),
        "bad.txt": "x",
    }
    exports_dir = write_files(f"{folder}/exports", export_files)

    for command in (
        f"import --source {source_dir}",
        f"load-polls --landing {landing_dir} --tracked {source_dir}/tracked_servers.parquet",
        "live size_alerts",
        f"daily --exports {exports_dir} --home 1 --run-at 2025-04-07T06:00",
        f"load-rosters --exports {exports_dir}",
    ):
        main([*command.split(), "--tables", f"{folder}/tables"])

    assert caplog.text.count("Rejected for its header: bad.txt") == 1
    assert "user_id='ann'" in caplog.text
    tables = Tables(spark, f"{folder}/tables")
    assert tables.roster.count() == 2
    assert values(open_live_table("size_alerts", tables).read(), "size_change") == [-50]
