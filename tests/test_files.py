"""Tests for reading and writing deliveries as directories of files."""

from __future__ import annotations

import gzip
import json

import pytest

from playmart.quality.deliveries import folder_manifest
from tests.support import LOG_PATHS, START, assert_rows, log_line


def test_manifest_includes_empty_files(spark, tmp_path):
    (tmp_path / "empty.json").touch()
    # The truncated line is synthetic test data.
    (tmp_path / "full.json").write_text(f'{log_line()}\n\n{{"ts":\n')
    expected = [
        ("empty.json", 0, 0, 0, 0, None, None),
        ("full.json", 3, 1, 1, 1, START, START),
    ]
    assert_rows(folder_manifest(spark, str(tmp_path), LOG_PATHS), expected)
