from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from playmart.llm.cli import COMMANDS, main, run_command
from playmart.llm.queries import document_shards
from tests.support import assert_rows, data_folder, collect_sorted_rows


def test_command_writes_full_result(spark, tmp_path):
    data_dir = data_folder("sf0.001")
    output_dir = tmp_path / "shards"
    main(["document_shards", "--data", data_dir, "--output", str(output_dir)])
    assert_rows(
        pq.read_table(output_dir), collect_sorted_rows(document_shards(spark, data_dir))
    )


def test_fails_fast_when_output_exists(spark, tmp_path):
    with pytest.raises(SystemExit, match="exists already"):
        run_command(
            lambda *_: pytest.fail("ran"), ["--data", "none", "--output", str(tmp_path)]
        )


def test_help_lists_all_commands(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(query.__name__ in help_text for query in COMMANDS)
