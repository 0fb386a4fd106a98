"""First-touch and last-touch attribution of opportunities to campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.functions.keys import email_key
from lakeshape.functions.parsing import parse_day_first_time
from lakeshape.operators.columns import union_all
from lakeshape.operators.joins import lookup
from lakeshape.operators.ordering import add_exclusive_running_total
from lakeshape.plans.crm import get_latest_versions
from lakeshape.sources import open_tables
from lakeshape.sources.landed_files import get_valid_records, unpack_files
from lakeshape.sources.schemas import ACTIVE
from lakeshape.sources.tables import EntitySource
from lakeshape.storage import materialize, materialize_and_count

# Event types on an email address's timeline. This order breaks timestamp ties so both window bounds are inclusive.
_OPENING, _TOUCHED, _CLOSING = 0, 1, 2


def _aggregate_touchpoints(tables: EntitySource) -> DataFrame:
    """Return the distinct ``touches`` count and minimum ``campaign`` per email address and timestamp."""
    chunks = unpack_files(tables.entity("file"), "mail", "mail_zip")
    return (
        get_valid_records(chunks, ["email", "campaign", "action", "action_time"])
        .filter("action IN ('open', 'click')")
        .select(
            email_key("email"),
            parse_day_first_time("action_time"),
            "campaign",
            "action",
        )
        .toDF("address", "time", "campaign", "action")
        .dropna()
        .groupBy("address", "time", F.lit(_TOUCHED).alias("kind"))
        .agg(
            F.count_distinct("campaign", "action").alias("touches"),
            F.min("campaign").alias("campaign"),
        )
    )


def campaign_attribution(
    spark: SparkSession, source: str, within_days: int = 90
) -> DataFrame:
    """Return active contacts' opportunities with the touch count and first and last campaign in the lookback window.

    A touch is an open or a click. Joining on email address would be many-to-many for shared addresses. Instead,
    touches and window bounds are unioned into one timeline with an exclusive running total of touches. The totals
    at a window's bounds give its touch count and serve as join keys for its first and last touch.
    """
    tables = open_tables(spark, source)
    contacts = (
        tables.entity("contact")
        .filter(ACTIVE)
        .select("person_id", email_key("email_address").alias("address"))
    )
    latest_opportunities = get_latest_versions(
        tables.entity("opportunity"), "person_id", "statecode", "createdon"
    )
    bounds = f"stack(2, {_OPENING}, createdon - INTERVAL {within_days:d} DAYS, {_CLOSING}, createdon) AS (kind, time)"
    opportunities_with_email = lookup(
        latest_opportunities, contacts, "person_id", "inner"
    )
    windows = opportunities_with_email.selectExpr(
        "opportunity_id", "person_id", "statecode", "address", bounds
    )
    events, row_count = materialize_and_count(
        union_all([windows, _aggregate_touchpoints(tables)], fill_missing=True)
    )
    sort_keys = ["address", "time", "kind", "opportunity_id"]
    timeline = materialize(
        add_exclusive_running_total(
            events, F.col("touches"), sort_keys, "before", rows=row_count
        )
    )

    is_touch = F.col("kind") == _TOUCHED
    touch_ranges = timeline.filter(~is_touch).groupBy(
        "opportunity_id", "person_id", "statecode"
    )
    touch_ranges = touch_ranges.agg(
        F.min("before").alias("since"), F.max("before").alias("until")
    )
    first_touches = timeline.filter(is_touch).selectExpr(
        "before AS since", "campaign AS first"
    )
    last_touches = timeline.filter(is_touch).selectExpr(
        "before + touches AS until", "campaign AS last"
    )
    return lookup(
        lookup(touch_ranges, first_touches, "since"), last_touches, "until"
    ).selectExpr(
        "opportunity_id",
        "person_id",
        "statecode",
        "until - since AS touches",
        "IF(until > since, first, NULL) AS first_campaign",
        "IF(until > since, last, NULL) AS last_campaign",
    )
