"""Campaign engagement metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.functions.keys import email_key
from lakeshape.operators.joins import flag_matching
from lakeshape.sources import open_tables
from lakeshape.sources.landed_files import get_valid_records, unpack_files
from lakeshape.sources.schemas import ACTIVE

_DEDUP_COLUMNS = ("message_id", "campaign", "email", "action", "action_time")
_COUNTED_ACTIONS = {"sent": "sent", "opens": "open", "clicks": "click"}


def campaign_engagement(spark: SparkSession, source: str) -> DataFrame:
    """Count each campaign's sent messages, opens, clicks, recipients, and recipients who are active contacts.

    Exports overlap, so records are deduplicated across files.
    """
    tables = open_tables(spark, source)
    records = get_valid_records(
        unpack_files(tables.entity("file"), "mail", "mail_zip"), _DEDUP_COLUMNS
    )
    per_recipient = (
        records.select(*_DEDUP_COLUMNS)
        .distinct()
        .groupBy("campaign", email_key("email").alias("address"))
        .agg(
            *(
                F.count_if(F.col("action") == action).alias(name)
                for name, action in _COUNTED_ACTIONS.items()
            )
        )
    )
    contacts = (
        tables.entity("contact")
        .filter(ACTIVE)
        .select(email_key("email_address").alias("address"))
    )
    return (
        flag_matching(per_recipient, contacts, "address", "known")
        .groupBy("campaign")
        .agg(
            *(F.sum(name).alias(name) for name in _COUNTED_ACTIONS),
            F.count("address").alias("recipients"),
            F.count_if("known").alias("known_recipients"),
        )
    )
