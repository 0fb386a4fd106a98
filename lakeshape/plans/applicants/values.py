"""Jobs that convert form values to and from strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.functions.parsing import parse_float, whole_number
from lakeshape.functions.text import non_blank
from lakeshape.sources import open_tables
from lakeshape.sources.csv_files import DOUBLE_QUOTED, to_storage_schema, read_csv
from lakeshape.sources.lake import Lake


def cast_values(spark: SparkSession, source: str) -> DataFrame:
    """Cast applicants' free-text years of experience to float, integer and string; ``failed`` flags parse failures."""
    raw_value = non_blank("years_of_experience")
    parsed_value = parse_float(raw_value)
    return (
        open_tables(spark, source)
        .entity("applicant")
        .withColumns(
            {
                "as_float": parsed_value,
                "failed": raw_value.isNotNull() & parsed_value.isNull(),
            }
        )
        .withColumn("as_integer", whole_number("as_float"))
        .selectExpr(
            "person_id_oa",
            "years_of_experience AS raw_value",
            "as_float",
            "as_integer",
            "string(as_integer) AS as_text",
            "failed",
        )
    )


def nested_to_text(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Export the letters of recommendation as JSON in a CSV column; return the stored JSON and its parsed value."""
    letters = (
        open_tables(spark, source).entity("applicant").select("person_id_oa", "letters")
    )
    target = Lake.open(spark, lake)
    zone = target.process("oa", DOUBLE_QUOTED)
    with target.run("Export of letters of recommendation", "nested_to_text") as run:
        export = run.publish(zone, "letters", letters)
    stored = read_csv(
        spark,
        zone.path(export.dataset),
        zone.dialect,
        to_storage_schema(letters.schema),
    )
    return stored.select(
        "person_id_oa",
        F.col("letters").alias("letters_json"),
        F.from_json("letters", letters.schema["letters"].dataType).alias("letters"),
    )
