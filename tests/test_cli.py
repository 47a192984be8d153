"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest
from wickline.queries.catalog import QUERIES


def test_every_query_is_documented():
    query_docs = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    assert set(re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE)) == set(QUERIES)
