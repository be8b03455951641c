import re

import pytest

from stallbook.cli import main
from tests.support import sql_rows


@pytest.fixture
def stallbook(spark, capsys):
    """Return a CLI runner that parses the printed table into rows of cells, skipping the header."""

    def run(*args):
        main([str(arg) for arg in args])
        rows = re.findall(r"^\|(.*)\|$", capsys.readouterr().out, re.MULTILINE)
        return [[cell.strip() for cell in row.split("|")] for row in rows[1:]]

    return run


def test_stage_then_build_from_staging(stallbook, dirty_dir, tmp_path):
    assert (
        len(
            stallbook(
                "stage", dirty_dir, "from_shell", "--location", tmp_path / "staged"
            )
        )
        == 9
    )
    (audit,) = stallbook(
        "build", tmp_path / "staged", tmp_path / "built", "--source", "staging"
    )
    assert audit[1] == str(len(sql_rows(dirty_dir, "delivery_sales")))


def test_invalid_arguments_exit_with_error_message(stallbook, tmp_path):
    with pytest.raises(SystemExit, match="Path does not exist"):
        stallbook("build", tmp_path / "typo", tmp_path / "warehouse")
    with pytest.raises(SystemExit, match="No warehouse"):
        stallbook("report", tmp_path / "typo", tmp_path / "reports")
    with pytest.raises(SystemExit, match="No query"):
        stallbook("query", "reports.typo", tmp_path)


def test_list_prints_queries_with_descriptions(capsys):
    main(["list"])
    assert re.search(r"reports\.top_sellers +The ten sellers", capsys.readouterr().out)
