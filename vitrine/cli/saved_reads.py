"""Saved queries for the ``read`` command, each paired with the published tables it reads."""

from functools import partial

from vitrine.jobs.daily import ACTIVE_TABLE, BY_STATE_TABLE
from vitrine.operators import reads

SAVED_QUERIES = {
    "states": (reads.rank_states, [BY_STATE_TABLE]),
    "top-states": (partial(reads.rank_states, limit=5), [BY_STATE_TABLE]),
    "total": (reads.national_total, [BY_STATE_TABLE]),
    "preview-states": (reads.preview, [BY_STATE_TABLE]),
    "preview-active": (reads.preview, [ACTIVE_TABLE]),
    "active-total": (reads.active_total, [ACTIVE_TABLE]),
    "active-by-state": (reads.count_active_per_state, [ACTIVE_TABLE]),
    "active-by-snapshot": (reads.count_active_per_snapshot, [ACTIVE_TABLE]),
    "most-recent": (reads.most_recently_active, [ACTIVE_TABLE]),
    "last-30-days": (partial(reads.select_audience, max_days=30), [ACTIVE_TABLE]),
    "registered-and-active": (
        reads.compare_registered_and_active,
        [BY_STATE_TABLE, ACTIVE_TABLE],
    ),
}
