"""Incremental computation of the mart rows affected by patches to the silver tables.

Attributes and aggregates are recomputed only for affected events. Markets are re-enriched only if
they were patched or their event's attributes changed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from oddsmill.gold import marts
from oddsmill.operators.joins import lookup_join
from oddsmill.operators.rows import union_all
from oddsmill.operators.upsert import compute_diff
from oddsmill.session import run_concurrently
from oddsmill.sources.scratch import ScratchSpace
from oddsmill.sources.warehouse import Version
from oddsmill.tables import (
    EVENT_SUMMARY,
    SILVER_EVENT_SERIES,
    SILVER_EVENTS,
    SILVER_MARKETS,
    SILVER_SERIES,
    Table,
)

_AGGREGATED_COLUMNS = (
    "active",
    "closed",
    "accepting_orders",
    "volume24hr",
    "volume",
    "liquidity",
)


class ChangeSet:
    """Changes between two warehouse versions, derived from the `patches` to each silver table."""

    def __init__(
        self,
        before: Version,
        after: Version,
        patches: Mapping[Table, DataFrame],
        scratch: ScratchSpace,
    ):
        self._before = before
        self._after = after
        self._scratch = scratch
        self._patched_markets = patches[SILVER_MARKETS].select("condition_id")
        self._event_ids = scratch.stage(
            _find_affected_events(before, after, patches, scratch)
        )
        self._now, markets = run_concurrently(
            after.spark, lambda: self._description(after), self._markets_of_events
        )
        self._now[SILVER_MARKETS] = markets
        self._described = scratch.stage(marts.get_events_with_series(self.read))

    def read(self, table: Table) -> DataFrame:
        """Return a silver table's current rows for the affected events."""
        return self._now[table]

    def of(self, mart: Table) -> DataFrame:
        """Return the patch that updates a mart from `before` to `after`; see `compute_diff`."""
        if mart is EVENT_SUMMARY:
            keys = self._event_ids
            recomputed = marts.summarize_events(
                self.read(SILVER_MARKETS), self._described
            )
        else:
            keys = self._scratch.stage(
                self._patched_markets.union(self._redescribed_markets())
            )
            recomputed = marts.enrich_markets(
                self._after.read(SILVER_MARKETS, keys=keys), self._described
            )
        return compute_diff(self._after.read(mart, keys=keys), recomputed, mart.key)

    def _description(self, version: Version) -> dict[Table, DataFrame]:
        """Read the affected events, their series links and their series at the given version."""
        links = self._scratch.stage(
            version.read(SILVER_EVENT_SERIES, keys=self._event_ids)
        )
        return {
            SILVER_EVENTS: version.read(SILVER_EVENTS, keys=self._event_ids),
            SILVER_EVENT_SERIES: links,
            SILVER_SERIES: version.read(SILVER_SERIES, keys=links.select("series_id")),
        }

    def _markets_of_events(self) -> DataFrame:
        candidate_keys = self._after.candidates(SILVER_MARKETS, self._event_ids).select(
            "condition_id"
        )
        markets = self._after.read(
            SILVER_MARKETS, keys=self._scratch.stage(candidate_keys)
        )
        projected = self._scratch.stage(
            markets.select("condition_id", "event_id", *_AGGREGATED_COLUMNS)
        )
        return lookup_join(
            projected, self._event_ids, ["event_id"], "condition_id", how="inner"
        )

    def _redescribed_markets(self) -> DataFrame:
        previous_events = marts.get_events_with_series(
            self._description(self._before).__getitem__
        )
        changed_ids = compute_diff(
            previous_events, self._described, ["event_id"]
        ).select("event_id")
        markets = self.read(SILVER_MARKETS)
        events = self._scratch.stage(changed_ids)
        return lookup_join(
            markets, events, ["event_id"], "condition_id", "inner"
        ).select("condition_id")


def _find_affected_events(
    before: Version,
    after: Version,
    patches: Mapping[Table, DataFrame],
    scratch: ScratchSpace,
) -> DataFrame:
    """Return IDs of events that have a patched row, lost a market or belong to a renamed series."""
    old_markets = before.read(
        SILVER_MARKETS, keys=patches[SILVER_MARKETS].select("condition_id")
    )
    series_ids = patches[SILVER_SERIES].select("series_id")
    old_titles, new_titles = (
        version.read(SILVER_SERIES, keys=series_ids).select("series_id", "title")
        for version in (before, after)
    )
    renamed_series = scratch.stage(
        compute_diff(old_titles, new_titles, ["series_id"]).select("series_id")
    )
    affected_dfs = [
        patches[table] for table in (SILVER_EVENTS, SILVER_EVENT_SERIES, SILVER_MARKETS)
    ]
    affected_dfs += [old_markets, after.candidates(SILVER_EVENT_SERIES, renamed_series)]
    return union_all(df.select("event_id") for df in affected_dfs).dropna().distinct()
