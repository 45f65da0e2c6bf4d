"""Registry of the reports that run on a loaded warehouse, with the input tables of each."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from playmart.analytics import (
    charts,
    estimates,
    listeners,
    relations,
    revenue,
    sessions,
    usage,
)
from playmart.analytics.places import nearest_artists
from playmart.jobs.dimensions import resolve_artists
from playmart.learning.embeddings import learn_vectors
from playmart.learning.recommendations import recommend
from playmart.matching import diagnosis, duration, spelling
from playmart.model import FACT_SONGPLAYS, STAGING_EVENTS, STAGING_SONGS
from playmart.quality.staged import item_gaps
from playmart.quality.star import reconcile
from playmart.sources.warehouse import Warehouse
from playmart.spec import Table

_EVENTS = (STAGING_EVENTS,)
_SONGS = (STAGING_SONGS,)
_FACTS = (FACT_SONGPLAYS,)

REPORTS: dict[str, tuple[Callable[..., DataFrame], tuple[Table, ...]]] = {
    "active_users": (listeners.rolling_activity, _EVENTS),
    "ambiguous_song_matches": (diagnosis.ambiguous_titles, _EVENTS + _SONGS),
    "approx_artist_listeners": (estimates.artist_audiences, _EVENTS),
    "approx_heavy_songs": (estimates.heavy_songs, _EVENTS),
    "approx_length_quantiles": (estimates.length_quantiles, _EVENTS),
    "approx_similar_listeners": (relations.similar_listeners, _FACTS),
    "artist_communities": (relations.listening_communities, _FACTS + _SONGS),
    "artist_flow_rank": (relations.flow_ranks, _FACTS),
    "artist_identity_groups": (relations.identity_groups, _SONGS),
    "artist_play_share": (charts.play_shares, _FACTS),
    "artist_royalty_shares": (revenue.royalty_shares, _FACTS),
    "artists_played_together": (relations.related_artists, _FACTS),
    "catalog_coverage": (charts.coverage_by_decade, _FACTS + _SONGS),
    "cohort_retention": (listeners.weekly_retention, _EVENTS),
    "device_usage": (usage.usage_by_device, _EVENTS),
    "fact_reconciliation": (reconcile, _EVENTS + _SONGS + _FACTS),
    "listening_streaks": (listeners.streaks, _EVENTS),
    "match_songs_by_duration": (duration.closest_songs, _EVENTS + _SONGS),
    "match_songs_fuzzy": (spelling.near_matches, _EVENTS + _SONGS),
    "match_songs_normalized": (spelling.normalized_matches, _EVENTS + _SONGS),
    "most_liked_songs": (sessions.likes_per_song, _EVENTS),
    "nearby_artists": (nearest_artists, _FACTS + _SONGS),
    "next_song_transitions": (sessions.likely_successors, _EVENTS),
    "peak_concurrent_plays": (usage.hourly_peaks, _EVENTS),
    "recommend_songs": (recommend, _FACTS),
    "resolve_dim_artists": (resolve_artists, _SONGS),
    "session_item_gaps": (item_gaps, _EVENTS),
    "session_summary": (sessions.summarize_sessions, _EVENTS),
    "shared_account_sessions": (sessions.conflicting_visits, _EVENTS),
    "song_embeddings": (learn_vectors, _FACTS),
    "song_skip_rates": (sessions.skip_rates, _EVENTS),
    "subscription_movements": (revenue.weekly_movements, _EVENTS),
    "top_artists_by_location": (charts.local_favourites, _FACTS + _SONGS),
    "trending_songs": (charts.fastest_risers, _FACTS),
    "unmatched_songs": (diagnosis.missed_songs, _EVENTS + _SONGS),
    "upgrade_funnel": (listeners.funnel, _EVENTS),
    "usage_cube": (usage.weekly_pattern, _FACTS),
    "user_listening_profile": (listeners.listening_profiles, _EVENTS),
    "weekly_song_chart": (charts.weekly_chart, _FACTS),
}


def run_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Run the named report against the full warehouse tables instead of a data directory."""
    report, tables = REPORTS[name]
    return report(*map(warehouse.read, tables))
