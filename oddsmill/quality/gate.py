"""Data quality checks that run on silver before gold is published."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from oddsmill.operators.grouping import sum_by_key
from oddsmill.sources.folders import TableReader
from oddsmill.tables import (
    SILVER_EVENT_SERIES,
    SILVER_EVENTS,
    SILVER_MARKETS,
    SILVER_SERIES,
    Table,
)

log = logging.getLogger(__name__)


class QualityError(RuntimeError):
    """Raised when data fails a quality check and must not be published."""


class QualityCheck(NamedTuple):
    """A check whose `observed` SQL expression is summed over row counts per event or series id."""

    table: Table
    blocking: bool
    observed: str
    wants_rows: bool = False


CHECKS = {
    "events_not_empty": QualityCheck(SILVER_EVENTS, True, "events", wants_rows=True),
    "markets_not_empty": QualityCheck(SILVER_MARKETS, True, "markets", wants_rows=True),
    "series_not_empty": QualityCheck(SILVER_SERIES, True, "series", wants_rows=True),
    "events_null_key": QualityCheck(SILVER_EVENTS, True, "if(id IS NULL, events, 0)"),
    "markets_null_key": QualityCheck(SILVER_MARKETS, True, "keyless_markets"),
    "markets_without_event": QualityCheck(
        SILVER_MARKETS, False, "if(events = 0, markets, 0)"
    ),
    "links_without_event": QualityCheck(
        SILVER_EVENT_SERIES, False, "if(events = 0, event_links, 0)"
    ),
    "links_without_series": QualityCheck(
        SILVER_EVENT_SERIES, False, "if(series = 0, series_links, 0)"
    ),
    "events_with_several_primaries": QualityCheck(
        SILVER_EVENT_SERIES, False, "int(primaries > 1)"
    ),
}


def report(read_table: TableReader) -> DataFrame:
    """Return one row per check with its `observed` count and whether it `passed`.

    All four tables are aggregated by id in a single shuffle. There is no join, so even an event
    with a third of all markets does not cause skew.
    """
    links_df = read_table(SILVER_EVENT_SERIES)
    counts_by_id = sum_by_key(
        [
            read_table(SILVER_EVENTS).selectExpr("event_id AS id", "1 AS events"),
            read_table(SILVER_SERIES).selectExpr("series_id AS id", "1 AS series"),
            read_table(SILVER_MARKETS).selectExpr(
                "event_id AS id",
                "1 AS markets",
                "int(condition_id IS NULL) AS keyless_markets",
            ),
            links_df.selectExpr(
                "event_id AS id", "1 AS event_links", "int(is_primary) AS primaries"
            ),
            links_df.selectExpr("series_id AS id", "1 AS series_links"),
        ],
        ["id"],
    )
    observed_counts = counts_by_id.selectExpr(
        *(
            f"coalesce(sum({check.observed}), 0) AS {name}"
            for name, check in CHECKS.items()
        )
    )
    stack_args = ", ".join(
        f"'{name}', {check.blocking}, {name}, {name} {'>' if check.wants_rows else '='} 0"
        for name, check in CHECKS.items()
    )
    return observed_counts.selectExpr(
        f"stack({len(CHECKS)}, {stack_args}) AS (check_name, blocking, observed, passed)"
    )


def enforce_checks(
    read_table: TableReader, read_changed: TableReader | None = None
) -> None:
    """Raise `QualityError` if a blocking check fails; other failures are logged as warnings.

    If the tables have passed before, pass `read_changed` to check only the data changed since.
    """
    blocking_failures = []
    for name, blocking, observed, _ in (
        report(read_changed or read_table).filter("NOT passed").collect()
    ):
        if (
            read_changed
            and CHECKS[name].wants_rows
            and not read_table(CHECKS[name].table).isEmpty()
        ):
            continue
        message = f"{CHECKS[name].table.name} fails {name} with a count of {observed}"
        if blocking:
            blocking_failures.append(message)
        else:
            log.warning(message)
    if blocking_failures:
        raise QualityError("; ".join(blocking_failures))


def require_unique_keys(table: Table, df: DataFrame) -> int:
    """Return the row count, or raise `QualityError` if `df` contains duplicate keys."""
    key_counts = df.groupBy(*table.key).count()
    first_duplicate_expr = F.min(when(col("count") > 1, struct(*key_counts.columns)))
    row_count, duplicate = key_counts.agg(count("*"), first_duplicate_expr).first()
    if duplicate:
        raise QualityError(
            f"{table.name} must have one row per key, but has {duplicate.asDict()}"
        )
    return row_count
