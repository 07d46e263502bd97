"""Keyed play tables, their lookups and the star-join questions."""

from __future__ import annotations

import pytest

from starloom.plans import serving
from tests.conftest import assert_same_rows


def test_plays_by_hour(spark, small_dir, duck):
    assert_same_rows(serving.plays_by_hour(spark, small_dir), duck, serving.PLAYS_BY_HOUR_SQL)
