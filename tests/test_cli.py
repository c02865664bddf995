"""End-to-end CLI tests using synthetic input files."""

import pyarrow.parquet as pq
import pytest

from playlog.cli import main
from playlog.jobs import JOBS
from tests.support import collect_multiset, listen_line, collect_rows, write_lines


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_cli(*args):
        output_dir = tmp_path_factory.mktemp("result") / "rows"
        main(["--save", str(output_dir), *map(str, args)])
        return pq.read_table(output_dir) if output_dir.exists() else None

    return run_cli


def test_loads_json_and_queries_warehouse(run, tmp_path):
    listens = [("ann", 0), ("ann", 60), ("bo", 86_400)]
    lines = [
        listen_line(user, "m", 1_551_400_000 + offset, "song", "band")
        for user, offset in listens
    ]
    json_path = write_lines(tmp_path / "in" / "a.json", [*lines, "{"])
    warehouse = tmp_path / "w"

    load_log = run("load", warehouse, "--json-dir", tmp_path / "in")
    assert collect_rows(load_log) == [("a.json", 4, 3, 1, 3, 2, 1, 3)]
    assert collect_multiset(run("report", warehouse)) == collect_multiset(
        run("crosscheck", json_path)
    )
    assert collect_rows(run("run", "top_users_by_listens", warehouse, "limit=1")) == [
        ("ann", 2)
    ]

    script = [
        "-- users",
        "SELECT * FROM dim_user;",
        "SELECT count(*) AS n FROM fact_listen;",
    ]
    assert collect_rows(
        run("sql", warehouse, write_lines(tmp_path / "ask.sql", script))
    ) == [(3,)]


def test_loads_csv_converted_from_json(run, tmp_path, capsys):
    json_path = write_lines(
        tmp_path / "a.json", [listen_line(), listen_line(), listen_line("NA")]
    )
    run("to-csv", json_path, tmp_path / "csv")
    run("load", tmp_path / "w", "--csv", tmp_path / "csv")
    run("tidy", tmp_path / "w")
    assert capsys.readouterr().out == ""
    assert collect_rows(
        run("sql", tmp_path / "w", "SELECT listen_sk FROM fact_listen")
    ) == [(1,)]
    run("folders", tmp_path / "w", "dim_user")
    assert pq.read_table(capsys.readouterr().out.strip())["user_id"].to_pylist() == [
        "u"
    ]


def test_jobs_command_lists_all_jobs(capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_rejects_unknown_job_option(capsys):
    with pytest.raises(SystemExit):
        main(["run", "top_tracks", "anywhere", "size=3"])
    assert "top_tracks takes limit" in capsys.readouterr().err
