"""The command-line entry parses its options without starting Spark."""

from __future__ import annotations

import pytest

from engagekit.__main__ import main


def test_help_exits_cleanly(capsys):
    with pytest.raises(SystemExit) as stop:
        main(["--help"])
    assert stop.value.code == 0
    assert "--warehouse" in capsys.readouterr().out


def test_unknown_environment_is_refused_before_spark_starts():
    with pytest.raises(SystemExit) as stop:
        main(["--source", "/data/in", "--warehouse", "/data/wh", "--env", "staging"])
    assert stop.value.code == 2
