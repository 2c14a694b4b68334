from datetime import date

import pytest

from lobbycard.cli import main
from lobbycard.jobs import JOBS


def test_list_prints_all_jobs(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_run_rejects_unsupported_job_option():
    with pytest.raises(SystemExit, match="--store"):
        main(["run", "extract_sales", "anywhere", "--store", "somewhere"])
