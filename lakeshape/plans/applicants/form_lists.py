"""Jobs that read and edit the form's array columns without exploding them. None of them shuffles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.functions.lists import (
    coalesce_empty_array,
    remove_at,
    remove_first,
    set_at,
    zip_shortest,
)
from lakeshape.functions.maps import (
    map_delete,
    map_delete_where,
    map_from_list,
    map_put,
)
from lakeshape.functions.sequences import int_range
from lakeshape.sources import open_tables


def _read_applicants(spark: SparkSession, source: str) -> DataFrame:
    return open_tables(spark, source).entity("applicant")


def list_access_edit(
    spark: SparkSession, source: str, added: str = "Other", dropped: str = "Finance"
) -> DataFrame:
    """Index into each applicant's interests and apply four independent edits: replace, append, pop and remove."""
    return _read_applicants(spark, source).select(
        "person_id_oa",
        F.array_size("interests").alias("list_length"),
        F.get("interests", 1).alias("second_item"),
        set_at("interests", 1, added).alias("replaced"),
        F.array_append("interests", added).alias("appended"),
        remove_at("interests", 2).alias("popped"),
        remove_first("interests", dropped).alias("removed"),
        F.get("letters", 0)["name"].alias("first_referee"),
    )


def list_combine(spark: SparkSession, source: str) -> DataFrame:
    """Combine each applicant's schools and employers into concatenated, nested and zipped arrays."""
    schools = coalesce_empty_array("trainings.organization")
    employers = coalesce_empty_array("experiences.organization")
    return _read_applicants(spark, source).select(
        "person_id_oa",
        F.concat(schools, employers).alias("extended"),
        F.array(schools, employers).alias("nested"),
        zip_shortest(studied_at=schools, worked_at=employers).alias("zipped"),
    )


def map_lookup(
    spark: SparkSession, source: str, language: str = "English", level: int = 5
) -> DataFrame:
    """Return whether each applicant lists ``language`` at ``level``, and the matching form entry's number."""

    def build_key(entry: Column) -> Column:
        name = entry["name"]
        entry_level = entry["level_number"]
        return F.when(
            name.isNotNull() & entry_level.isNotNull(),
            F.struct(name.alias("name"), entry_level.alias("level")),
        )

    lookup_key = F.struct(F.lit(language).alias("name"), F.lit(level).alias("level"))
    return (
        _read_applicants(spark, source)
        .withColumn(
            "numbers", map_from_list("languages", build_key, lambda entry: entry["num"])
        )
        .select(
            "person_id_oa",
            F.size("numbers").alias("map_size"),
            F.map_contains_key("numbers", lookup_key).alias("has_key"),
            F.try_element_at("numbers", lookup_key).alias("found_num"),
        )
    )


def map_edit(spark: SparkSession, source: str, min_level: int = 3) -> DataFrame:
    """Edit each applicant's language levels: drop French and levels below ``min_level``, then set Spanish to 1."""
    levels = map_from_list(
        "languages", lambda entry: entry["name"], lambda entry: entry["level_number"]
    )
    levels = map_delete(levels, "French")
    levels = map_delete_where(levels, lambda _, level: level < min_level)
    levels = map_put(levels, "Spanish", 1)
    return _read_applicants(spark, source).select(
        "person_id_oa", F.explode(levels).alias("language", "level_number")
    )


def sequence_transform(spark: SparkSession, source: str) -> DataFrame:
    """Generate arrays sized by each applicant's interest count: squares, even numbers, parities and letters A to Y."""
    n = F.col("n")
    codes = int_range(ord("A"), F.least(ord("A") + n, F.lit(ord("Z"))))
    return (
        _read_applicants(spark, source)
        .select(
            "person_id_oa", F.array_size(coalesce_empty_array("interests")).alias("n")
        )
        .withColumns(
            {
                "squares": F.transform(int_range(1, n + 1), lambda x: x * x),
                "evens": int_range(0, 2 * n, 2),
                "parities": F.transform(int_range(0, n), lambda x: x % 2),
                "alphabet": F.transform(
                    codes,
                    lambda code: F.struct(
                        code.cast("int").alias("code"), F.char(code).alias("letter")
                    ),
                ),
            }
        )
    )
