from datetime import date

import pytest

from appgauge import Arms, Period, cli


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert "--data" in capsys.readouterr().out


def test_options_are_parsed_as_job_parameter_types():
    command_line = "aa-test --data in --output out --period 2024-05-24..2024-05-30 --arms 2,3 --seed 7"
    options = cli.build_parser().parse_args(command_line.split())
    assert options.period == Period(date(2024, 5, 24), date(2024, 5, 30))
    assert (options.arms, options.seed, options.tests) == (Arms(2, 3), 7, 10_000)


def test_rejects_reversed_period(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(
            "backfill-metrics --target t --progress p --period 2024-02-01..2024-01-01".split()
        )
    assert "invalid period" in capsys.readouterr().err


def test_runs_job_from_command_line(spark, four_users, tmp_path, capsys):
    options = [
        "--target",
        f"{tmp_path}/metrics",
        "--run-date",
        "2024-01-03",
        "--semantics",
        "corrected",
    ]
    cli.main(["load-metrics", "--data", four_users.folder, *options])
    assert spark.read.parquet(f"{tmp_path}/metrics").count() == 6
    assert "Android" in capsys.readouterr().out
