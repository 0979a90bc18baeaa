"""The command line lists every query function and runs one."""

from __future__ import annotations

import inspect

from vantage import __main__ as cli
from vantage.jobs import epidemic, films, housing


def test_lists_every_query_function():
    listed = cli.available_queries()
    for module in (epidemic, films, housing):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith(("_", "run_")):
                assert name in listed
                assert inspect.getdoc(fn), f"{name} has no description"


def test_runs_a_query(spark, tiny_root, capsys):
    assert cli.main(["run", "global_totals", tiny_root, "--show", "1"]) == 0
    assert "DeathPercentage" in capsys.readouterr().out
    assert cli.main(["run", "no_such_query", tiny_root]) == 2


def test_parameters_reach_the_query(spark, tiny_root, capsys):
    assert cli.main(["run", "death_percentage", tiny_root, "--param", "place=JORRAMIGAL ", "--show", "2"]) == 0
    assert "Jorramigal" in capsys.readouterr().out
    params = cli.parse_params(epidemic.feed_infected_series, ["locations=A,B"])
    assert params == {"locations": ["A", "B"]}
    assert cli.main(["run", "global_totals", tiny_root, "--param", "place=x"]) == 2


def test_numeric_parameters_are_converted():
    assert cli.parse_params(films.films_scatter_density, ["bins=7"]) == {"bins": 7}
