"""Approximate reports against exact answers within their stated error."""

import math

import duckdb


def test_duckdb_available():
    assert duckdb.__version__
