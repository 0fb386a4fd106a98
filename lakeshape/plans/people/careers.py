"""Education and employment history: countries and length of experience."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.functions.keys import country_key
from lakeshape.functions.lists import set_add, set_discard, set_intersection, set_union
from lakeshape.operators.intervals import count_covered_days, merge_intervals
from lakeshape.session import get_setting
from lakeshape.sources import open_tables
from lakeshape.sources.schemas import ACTIVE
from lakeshape.sources.tables import EntitySource

# Default end date for open-ended jobs; override it with spark.lakeshape.asOf.
# Using a fixed date instead of the current date keeps reruns reproducible.
DEFAULT_AS_OF = "2017-04-01"

DAYS_PER_YEAR = 365.25

_VALID_RECORD_FILTER = f"{ACTIVE} AND person_id IS NOT NULL"


def _get_employment_periods(tables: EntitySource) -> DataFrame:
    jobs = tables.entity("experience").filter(_VALID_RECORD_FILTER)
    as_of = F.lit(get_setting(jobs.sparkSession, "asOf") or DEFAULT_AS_OF).cast("date")
    return jobs.withColumn("end_date", F.coalesce("end_date", as_of))


def compute_experience_totals(tables: EntitySource) -> DataFrame:
    """Compute ``days`` and ``years`` worked per person with a valid job, counting overlapping periods once."""
    covered_days = count_covered_days(
        _get_employment_periods(tables), "person_id", "start_date", "end_date"
    )
    return covered_days.withColumn("years", F.col("days") / DAYS_PER_YEAR)


def get_career_countries(tables: EntitySource) -> DataFrame:
    """Return ``person_id``, ``entity`` and normalized, non-null ``country`` from active education and job records."""
    records = tables.entity("training", "experience").filter(_VALID_RECORD_FILTER)
    return records.select(
        "person_id", "entity", country_key("country").alias("country")
    ).filter("country IS NOT NULL")


def merge_job_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Merge each person's jobs into continuous employment intervals, each with its duration and job count."""
    segments = merge_intervals(
        _get_employment_periods(open_tables(spark, source)),
        "person_id",
        "start_date",
        "end_date",
    )
    return segments.withColumnRenamed("periods", "jobs")


def covered_duration(spark: SparkSession, source: str) -> DataFrame:
    """Return non-overlapping days and years of experience per person, including inactive contacts."""
    return compute_experience_totals(open_tables(spark, source))


def country_set_ops(spark: SparkSession, source: str, home: str = "ES") -> DataFrame:
    """Collect sorted sets of study and work countries per person, and apply set operations to them and ``home``."""
    entity_by_column = {"studied": "training", "worked": "experience"}
    aggregations = [
        F.sort_array(
            F.collect_set(F.when(F.col("entity") == entity, F.col("country")))
        ).alias(name)
        for name, entity in entity_by_column.items()
    ]
    return (
        get_career_countries(open_tables(spark, source))
        .groupBy("person_id")
        .agg(*aggregations)
        .withColumns(
            {
                "in_either": set_union("studied", "worked"),
                "in_both": set_intersection("studied", "worked"),
                "studied_plus_home": set_add("studied", home),
                "worked_abroad": set_discard("worked", home),
            }
        )
    )
