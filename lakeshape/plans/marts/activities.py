"""Marts for sales tasks and follow-up calls, which exist only in the legacy lake's files.

The marts skip unreadable files and malformed records; ``csv_legacy_scan`` reports them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.functions.parsing import parse_id, parse_time
from lakeshape.plans.marts.publishing import Mart, publish_mart
from lakeshape.sources import open_tables
from lakeshape.sources.lake import Lake
from lakeshape.sources.landed_files import (
    get_valid_records,
    validate_records,
    report_rejects,
    unpack_files,
)
from lakeshape.sources.tables import EntitySource
from lakeshape.storage import materialize

_TASK_COLUMNS = {
    "task_id": parse_id,
    "status": F.col,
    "creation_date": parse_time,
    "actual_end": parse_time,
}

_FOLLOWUP_COLUMNS = {
    "followup_id": parse_id,
    "opportunity_id": parse_id,
    "enrollment_id": parse_id,
    "task_type": F.col,
    "subject": F.col,
    "call_feedback": F.col,
    "status": F.col,
    "creation_date": parse_time,
}


def _read_distinct_records(
    tables: EntitySource, dataset: str, parsers: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    chunks = unpack_files(
        tables.entity("file").filter(F.col("dataset") == dataset), "legacy"
    )
    parsed_columns = [parser(name).alias(name) for name, parser in parsers.items()]
    return get_valid_records(chunks, list(parsers)).select(parsed_columns).distinct()


OPPORTUNITY_TASK = Mart(
    "CRM",
    "OpportunityTask",
    lambda tables: _read_distinct_records(tables, "task", _TASK_COLUMNS),
)
LEAD_FOLLOWUP = Mart(
    "CRM",
    "OnlineLeadFollowup",
    lambda tables: _read_distinct_records(tables, "followup", _FOLLOWUP_COLUMNS),
)


def mart_opportunity_task(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Publish typed, deduplicated sales tasks from the legacy files. Unparseable values become null."""
    return publish_mart(OPPORTUNITY_TASK, spark, source, lake)


def mart_lead_followup(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Publish typed, deduplicated follow-up calls on online leads from the legacy files."""
    return publish_mart(LEAD_FOLLOWUP, spark, source, lake)


def csv_legacy_scan(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Return the key, subject, free text and status of each valid record in the legacy files as raw strings.

    These files use LF CR as the record terminator and were appended to by reruns. Unreadable files and
    malformed records go to the lake's ``legacy_files`` rejects table.
    """
    chunks = materialize(
        unpack_files(open_tables(spark, source).entity("file"), "legacy")
    )
    report_rejects(chunks, Lake.open(spark, lake), "legacy_files")
    return (
        validate_records(chunks, ["subject", "call_feedback", "notes", "status"])
        .filter("reason IS NULL")
        .selectExpr(
            "file_path",
            "nullif(fields[0], '') AS record_key",
            "subject",
            "coalesce(call_feedback, notes) AS free_text",
            "status",
        )
    )
