"""End-to-end tests for the command-line interface."""

import pytest

from siftwell import cli, schemas
from siftwell.operators.logs import RELEASE_LABEL
from siftwell.sources.topic import append_messages
from tests.support import (
    at,
    data_folder,
    log_line,
    millis,
    payload,
    write_file,
    write_reviews,
)

NOON = at("2022-11-07T12")


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a function that runs a CLI command, replacing @ with `tmp_path`, and returns its stdout."""

    def run_command(command):
        cli.main(command.replace("@", str(tmp_path)).split())
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def inputs(frame, tmp_path, run):
    """Create minimal live data sources and return the CLI flag for each input parameter."""
    write_reviews(
        tmp_path / "archive/20221107/reviews-1200.04",
        ("u", 2.0, millis("2022-11-07T12:01")),
    )
    append_messages(
        frame(
            [(1, payload("u", 5, millis("2022-11-07T12:02")), NOON, NOON)],
            schemas.MESSAGE,
        ),
        f"{tmp_path}/topic",
    )
    entry = log_line("cart", "2021-04-09T19:00:00", "ERROR", "lost 1", "pod", "release")
    write_file(tmp_path / "logs/2021/04/09/19:00:00.json", entry)
    write_file(tmp_path / "lists/categories-all.txt", "old")
    run(
        "score-hour --archive-root @/archive --date 20221107 --hour-of-day 12 --output-table @/scores"
    )
    return {
        "reviews": "--reviews @/archive",
        "messages": "--messages @/topic",
        "deliveries": "--deliveries @/topic",
        "scores": "--scores @/scores",
        "lines": "--lines @/logs/**/*.json",
        "export": "--export @/logs",
        "known": "--known @/lists",
        "routed": "--routed @/routed",
        "hours": "--hours 2022-11-07 2022-11-08",
        "day": "--day 2022-11-08",
        "train_before": "--train-before 2021-04-09T19",
    }


def test_registers_categories_and_routes_logs(tmp_path, run, inputs):
    assert "cart" in run(
        "update-categories --log-root @/logs --folder @/lists --run-hour 2021-04-09T20"
    )
    run(
        "route-logs --log-root @/logs --folder @/lists --run-hour 2021-04-09T22:00+02:00 --output-root @/routed"
    )
    assert (
        len(list(tmp_path.glob("routed/category=cart/hour=2021-04-09-19/*.txt"))) == 1
    )


def test_merges_discovered_categories_and_prints_staged_paths(tmp_path, run, inputs):
    run("discover-categories --pattern @/logs/**/*.json --output @/lists/found")
    stdout = run(
        "merge-categories --folder @/lists --staged-prefix found/part- --show 0"
    )
    assert (tmp_path / "lists/categories-all.txt").read_text() == "cart\nold\n"
    assert (
        stdout.split()
        == [str(path) for path in tmp_path.glob("lists/found/part-*")]
        != []
    )


@pytest.mark.parametrize(
    "name",
    [
        "service-health",
        "error-patterns",
        "distinctive-words",
        "log-sample",
        "templates",
        "registry-drift",
    ],
)
def test_reports_support_custom_category_label(run, inputs, name):
    flags = [
        inputs[parameter]
        for parameter in cli.get_parameters(cli.REPORTS[name])
        if parameter in inputs
    ]
    stdout = run(f"report {name} {' '.join(flags)} --label {RELEASE_LABEL}")
    assert "release|" in stdout and "cart|" not in stdout


def test_every_report_runs_on_live_data(run, inputs):
    for name, report in cli.REPORTS.items():
        flags = [
            inputs[parameter]
            for parameter in cli.get_parameters(report)
            if parameter in inputs
        ]
        assert run(f"report {name} {' '.join(flags)}").startswith("+-"), name


def test_every_stream_runs_on_live_data(tmp_path, run, inputs, caplog):
    outputs = ("output", "output_table", "output_root", "late_output", "stats_table")
    for name, start_stream in cli.STREAMS.items():
        output_flags = {
            output: f"--{output.replace('_', '-')} @/{name}/{output}"
            for output in outputs
        }
        flags = [
            (inputs | output_flags).get(parameter, "")
            for parameter in cli.get_parameters(start_stream)
        ]
        run(f"stream {name} --checkpoint @/{name}/checkpoint {' '.join(flags)}")
        assert (tmp_path / name / "checkpoint/commits/0").exists(), name
    assert (
        "{'line_counts': {'categorized': 1, 'uncategorized': 0, 'parse_errors': 0}}"
        in caplog.text
    )


def test_saves_snapshot_query_result(spark, tmp_path, run):
    run(f"snapshot site_scores --folder {data_folder('sf0.001')} --save @/sites")
    assert spark.read.parquet(f"{tmp_path}/sites").count() > 0


def test_reports_missing_required_flag(run, capsys):
    with pytest.raises(SystemExit):
        run("count-words --pattern @/texts")
    assert "--output" in capsys.readouterr().err


def test_rejects_invalid_hour_with_single_line_error(run, capsys):
    with pytest.raises(SystemExit):
        run(
            "score-hour --archive-root @ --date 20221106 --hour-of-day 24 --output-table @/scores"
        )
    assert (
        capsys.readouterr().err
        == "siftwell: the hour of day must be from 0 to 23, not 24\n"
    )
