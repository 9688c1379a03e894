"""Read-only reports over a folder of tables.

Each function takes the session and the folder holding the tables and
returns a DataFrame; nothing is written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from changestream.config import prepare_session
from changestream.operators import activity, audits, editors, ingest, pages, profile, relay, reviews, rollup, sketches, text
from changestream.sources import tables


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.raw_changes(spark, base_dir)


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare_session(spark)
    return tables.feed_messages(spark, base_dir)


# Message log ------------------------------------------------------------


def validate_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.validate_messages(_messages(spark, base_dir))


def normalize_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.normalize_events(_messages(spark, base_dir))


def reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.reject_summary(_messages(spark, base_dir))


def event_field_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which JSON fields the message log carries, to catch changes of its schema."""
    return profile.field_profile(_messages(spark, base_dir))


def redelivery_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.redelivery_audit(_messages(spark, base_dir))


def arrival_lateness(spark: SparkSession, base_dir: str, late_threshold_seconds: float = 3600.0) -> DataFrame:
    return activity.arrival_lateness(_messages(spark, base_dir), late_threshold_seconds)


def relay_drop_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare_session(spark)
    return relay.relay_drop_counts(tables.feed_frames(spark, base_dir))


# Raw table: rollup views ---------------------------------------------------


def raw_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup.raw_count(_raw(spark, base_dir))


def run_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup.run_funnel(_raw(spark, base_dir))


def preview_raw(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return rollup.preview_raw(_raw(spark, base_dir), n)


def preview_report(spark: SparkSession, base_dir: str, n: int = 19) -> DataFrame:
    return rollup.preview_report(_raw(spark, base_dir), n)


def latest_changes(
    spark: SparkSession,
    base_dir: str,
    event_date: dt.date | str | None = None,
    wiki: str | None = None,
    event_hour: int | None = None,
    n: int | None = None,
) -> DataFrame:
    """One stored bucket, newest first; by default the busiest bucket."""
    raw = _raw(spark, base_dir)
    if event_date is None or wiki is None or event_hour is None:
        b = rollup.busiest_bucket(raw, ["event_date", "wiki", "event_hour"])
        if not b:
            return rollup.latest_changes(raw, dt.date(1970, 1, 1), "", 0, n)
        event_date, wiki, event_hour = b["event_date"], b["wiki"], b["event_hour"]
    return rollup.latest_changes(raw, event_date, wiki, event_hour, n)


def wiki_day_profile(
    spark: SparkSession, base_dir: str, event_date: dt.date | str | None = None, wiki: str | None = None
) -> DataFrame:
    """One wiki's stored hourly counts of one date; by default the busiest pair."""
    stored = tables.hourly_counts(spark, base_dir)
    if event_date is None or wiki is None:
        b = rollup.busiest_bucket(stored, ["event_date", "wiki"], weight="total_events")
        if not b:
            return rollup.wiki_day_profile(stored, dt.date(1970, 1, 1), "")
        event_date, wiki = b["event_date"], b["wiki"]
    return rollup.wiki_day_profile(stored, event_date, wiki)


def rollup_drift_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.rollup_drift_check(tables.hourly_counts(spark, base_dir), _raw(spark, base_dir))


def stale_bucket_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.stale_bucket_audit(_raw(spark, base_dir))


def duplicate_id_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.duplicate_id_audit(_raw(spark, base_dir))


def legacy_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.legacy_quality_report(tables.legacy_changes(spark, base_dir))


# Raw table: activity ------------------------------------------------------


def activity_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.activity_per_minute(_raw(spark, base_dir))


def activity_spikes(spark: SparkSession, base_dir: str, window: int = 24, threshold: float = 3.0) -> DataFrame:
    return activity.activity_spikes(_raw(spark, base_dir), window, threshold)


def spike_pages(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    return activity.spike_pages(_raw(spark, base_dir), k)


def editor_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return editors.editor_retention(_raw(spark, base_dir))


def log_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.log_reconciliation(_messages(spark, base_dir), _raw(spark, base_dir))


def hour_of_week_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.hour_of_week_profile(_raw(spark, base_dir))


def bot_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.bot_share(_raw(spark, base_dir))


def daily_wiki_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.daily_wiki_totals(_raw(spark, base_dir))


def wiki_volume_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.wiki_volume_rank(_raw(spark, base_dir))


def change_type_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.change_type_mix(_raw(spark, base_dir))


def namespace_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.namespace_activity(_raw(spark, base_dir))


def emission_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.emission_lag(_raw(spark, base_dir))


# Raw table: editors -------------------------------------------------------


def distinct_editors_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return editors.distinct_editors_daily(_raw(spark, base_dir))


def new_editors_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return editors.new_editors_daily(_raw(spark, base_dir))


def editor_activity_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return editors.editor_activity_histogram(_raw(spark, base_dir))


def top_bots(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    return editors.top_bots(_raw(spark, base_dir), k)


def anonymous_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return editors.anonymous_share(_raw(spark, base_dir))


def editor_sessions(spark: SparkSession, base_dir: str, gap_seconds: int = 1800) -> DataFrame:
    return editors.editor_sessions(_raw(spark, base_dir), gap_seconds)


def coedit_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return editors.coedit_components(_raw(spark, base_dir))


# Raw table: pages and text ------------------------------------------------


def page_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.page_growth(_raw(spark, base_dir))


def wiki_size_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.wiki_size_history(_raw(spark, base_dir))


def page_review_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """What was known of each change's page just before it, for models that must not look ahead."""
    return reviews.page_review_history(_raw(spark, base_dir), tables.change_reviews(spark, base_dir))


def largest_edits(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return pages.largest_edits(_raw(spark, base_dir), k)


def top_pages(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return pages.top_pages(_raw(spark, base_dir), k)


def edit_interval_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.edit_interval_stats(_raw(spark, base_dir))


def revision_chains(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.revision_chains(_raw(spark, base_dir))


def comment_terms(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    return text.comment_terms(_raw(spark, base_dir), k)


def vandalism_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.vandalism_signals(_raw(spark, base_dir))


# Raw table: sketches ------------------------------------------------------


def approx_distinct_editors(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_distinct_editors(_raw(spark, base_dir))


def approx_size_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_size_quantiles(_raw(spark, base_dir))


def approx_top_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_top_pages(_raw(spark, base_dir))
