"""The cleaning rules, one Column predicate each, in the order they apply.

F1 vendor present, F2 vendor known to the feed, F3 at least one passenger,
F4 pickup inside the period, F5 drop-off strictly after pickup. A rule that
is NULL for a row rejects it, as a SQL WHERE does. NaN passengers compare
greater than every number, so they pass F3.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripyard.feeds import DEFAULT_PERIOD, Feed, Period

RULE_NAMES: tuple[str, ...] = ("F1", "F2", "F3", "F4", "F5")


def wall_clock(text: str) -> Column:
    """A ``timestamp_ntz`` literal, never shifted by the session time zone."""
    return F.lit(text).cast("timestamp_ntz")


def vendor_present() -> Column:
    return F.col("VendorID").isNotNull()


def vendor_known(feed: Feed) -> Column:
    return F.col("VendorID").isin([float(v) for v in feed.vendor_ids])


def has_passengers() -> Column:
    return F.col("passenger_count") > 0


def in_period(ts: str | Column, period: Period = DEFAULT_PERIOD) -> Column:
    """Half-open wall-clock range, written as a range so it can be pushed down."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c >= wall_clock(period.start)) & (c < wall_clock(period.end))


def ends_after_start(feed: Feed) -> Column:
    return F.col(feed.dropoff_col) > F.col(feed.pickup_col)


def cleaning_rules(feed: Feed, period: Period = DEFAULT_PERIOD) -> list[tuple[str, Column]]:
    """The five rules of ``feed`` as ``(name, predicate)``, in order."""
    return [
        ("F1", vendor_present()),
        ("F2", vendor_known(feed)),
        ("F3", has_passengers()),
        ("F4", in_period(feed.pickup_col, period)),
        ("F5", ends_after_start(feed)),
    ]


def passes(rule: Column) -> Column:
    """True when the rule holds; NULL counts as failing."""
    return F.coalesce(rule, F.lit(False))


def keeps_row(feed: Feed, period: Period = DEFAULT_PERIOD) -> Column:
    """The conjunction of all rules: the row survives cleaning."""
    out = None
    for _, rule in cleaning_rules(feed, period):
        out = rule if out is None else out & rule
    return out


def first_failed_rule(feed: Feed, period: Period = DEFAULT_PERIOD) -> Column:
    """Name of the first rule that rejects the row, NULL when the row is kept."""
    expr = F
    for name, rule in cleaning_rules(feed, period):
        expr = expr.when(~passes(rule), F.lit(name))
    return expr
