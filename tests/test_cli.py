"""Tests for CLI subcommands, their defaults and option parsing."""

import inspect
import shutil

import pandas as pd
import pytest

from gridtide.cli import build_parser
from gridtide.jobs import get_all_jobs

COLUMN_TITLES = {"germany": "Germany/Luxembourg", "grid_load": "Total (grid load)"}


@pytest.mark.parametrize("name", sorted(get_all_jobs()))
def test_every_job_has_subcommand_with_matching_defaults(name):
    signature = inspect.signature(get_all_jobs()[name])
    positionals = [
        p.name for p in signature.parameters.values() if p.kind is not p.KEYWORD_ONLY
    ]
    arguments = vars(build_parser().parse_args([name, *positionals[1:]]))
    assert (arguments.pop("job"), arguments.pop("result")) == (
        get_all_jobs()[name],
        None,
    )
    bound_args = signature.bind(*positionals)
    bound_args.apply_defaults()
    assert bound_args.arguments == {"spark": "spark"} | arguments


def test_options_are_parsed_to_expected_types():
    arguments = build_parser().parse_args(
        "walk_forward_backtest in out --rounds 5 --fold-starts 2024-01-01 2024-02-01".split()
    )
    assert (arguments.rounds, arguments.fold_starts) == (
        5,
        ["2024-01-01", "2024-02-01"],
    )
