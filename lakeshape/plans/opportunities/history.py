"""Opportunity history as validity periods (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.operators.changes import build_validity_periods
from lakeshape.sources import open_tables
from lakeshape.sources.lake import Lake

TRACKED_COLUMNS = ("person_id", "program_id", "offering_id", "statecode", "statuscode")


def opportunity_history(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Publish and return the SCD Type 2 history of each opportunity's person, program, offering and state.

    An update that changes no tracked column does not start a new period. The current period has a null ``valid_to``.
    """
    versions = open_tables(spark, source).entity("opportunity")
    target = Lake.open(spark, lake)
    with target.run("History of opportunities", "opportunity_history") as run:
        periods = build_validity_periods(
            versions, "opportunity_id", "modifiedon", TRACKED_COLUMNS
        )
        output_df = periods.withColumn("period_no", F.col("period_no").cast("int"))
        history = run.publish(
            target.process("crm"), "CRM.OpportunityHistory", output_df
        )
    return history.read(keep_empty=True)
