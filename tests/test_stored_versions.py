"""Stored table versions, and refreshed neighbours against a full search."""

import random

import pytest

from frame_rows import rows
from ratinglens import jobs


def test_a_second_run_leaves_the_same_recommendations(spark, small, tmp_path):
    first = rows(jobs.daily_recommendation_refresh(spark, small, out_dir=str(tmp_path)))
    assert first and rows(jobs.daily_recommendation_refresh(spark, small, out_dir=str(tmp_path))) == first
