"""Test the CLI and settings validation."""

from math import ceil

import pytest

from lockstep import Settings, cli
from lockstep.jobs import JOBS


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == JOBS.keys()


@pytest.mark.parametrize(
    "wrong",
    [
        {"windows": ()},
        {"windows": (30, 30)},
        {"windows": (1,)},
        {"from_marts": True},
        {"poll_seconds": 5},
    ],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
