"""Each job against reference SQL stating the same result, run by DuckDB on the same tables."""

import pytest
from lorekeep.plans import search_jobs as sj


def test_search_and_frame_agree_on_count(spark, sf001):
    assert sj.verbal_only_spells(spark, sf001).count() == sj.verbal_only_frame(spark, sf001).count()
