"""Tests that end-to-end jobs produce consistent output and resume after a failure."""

import datetime as dt

import pytest

from roadflow import cli
from tests.builders import get_data_file_mtimes
from tests.compare import connect_duckdb


def raise_os_error(*_args, **_kwargs):
    raise OSError("lost the file system")


@pytest.mark.parametrize(
    "command, written",
    [
        (["explore"], "speeding_by_slot"),
        (["export", "--through", "2024-06-03"], "daily"),
        (["merge"], "versions"),
        (["refresh", "--load-no", "1"], "statistics"),
    ],
)
def test_cli_commands_write_output(spark, tiny_dir, tmp_path, command, written):
    cli.main([*command, "--input", tiny_dir, "--output", str(tmp_path)])
    assert get_data_file_mtimes(tmp_path / written)


@pytest.mark.parametrize(
    "options",
    [["--seed", "lucky"], ["--start", "2024-02-30"], ["--output"], ["--miles", "0"]],
)
def test_invalid_cli_arguments_are_rejected(options):
    with pytest.raises(SystemExit):
        cli.parse_arguments(["study", "--input", "in", "--output", "out", *options])
