"""Each report against its reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from changestream.operators import audits, pages, text
from changestream.plans import reports
from tests.helpers import assert_same_rows, duck


def test_edit_intervals_match_reference_sql(spark, sf001):
    got = reports.edit_interval_stats(spark, sf001).select("wiki", "title", "changes", "mean_interval_seconds")
    assert_same_rows(got.collect(), duck(sf001, pages.EDIT_INTERVAL_COUNTS_SQL))


def test_duplicate_ids_match_reference_sql(spark, sf001):
    got = reports.duplicate_id_audit(spark, sf001).select("source_event_id", "rows", "wikis")
    assert_same_rows(got.collect(), duck(sf001, audits.DUPLICATE_ID_COUNTS_SQL))
