"""Reusable relational operators built from DataFrame operations."""

from ledgerlink.operators.joins import left_join_spread, spread_null_keys, with_zero_salt
from ledgerlink.operators.lookup import code_domain
from ledgerlink.operators.presence import attach_presence, distinct_marker, presence_aggregate
from ledgerlink.operators.ranking import latest_by_end_time, latest_per_key, version_rank

__all__ = [
    "left_join_spread", "spread_null_keys", "with_zero_salt",
    "code_domain",
    "attach_presence", "distinct_marker", "presence_aggregate",
    "latest_by_end_time", "latest_per_key", "version_rank",
]
