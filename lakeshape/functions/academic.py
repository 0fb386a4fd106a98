"""Column expressions for intake names, test results and other admissions business rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshape.functions import ColumnOrName, as_column
from lakeshape.functions.parsing import PLAIN_NUMBER, full_match_or_null
from lakeshape.functions.text import non_blank, strip

# English month abbreviations, plus the four that differ in Spanish.
MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)
SPANISH_MONTHS = {"ENE": 1, "ABR": 4, "AGO": 8, "DIC": 12}

# Meteorological seasons in order, starting in December.
SEASONS = ("winter", "spring", "summer", "autumn")


def parse_intake(name: ColumnOrName) -> Column:
    """Parse an intake name such as 'OCT-2016' or 'ene-2017' to the first day of its month, or null if malformed."""
    month_map = {
        month: number for number, month in enumerate(MONTHS, 1)
    } | SPANISH_MONTHS
    intake = full_match_or_null(F.upper(strip(name)), "[A-Z]{3}-[0-9]{4}")
    month = F.map_from_arrays(F.lit(list(month_map)), F.lit(list(month_map.values())))[
        F.substring(intake, 1, 3)
    ]
    return F.make_date(F.substring(intake, 5, 4).cast("int"), month, F.lit(1))


def season(day: ColumnOrName) -> Column:
    """Return the meteorological season for a date."""
    return F.get(F.lit(list(SEASONS)), (F.month(day) % 12 / 3).cast("int"))


def academic_year(day: ColumnOrName, first_month: int = 9) -> Column:
    """Return the academic year for a date, formatted like '2016-2017'."""
    start_year = F.year(day) - (F.month(day) < first_month).cast("int")
    return F.concat(
        start_year.cast("string"), F.lit("-"), (start_year + 1).cast("string")
    )


def split_grade(grade: ColumnOrName, grade_type: ColumnOrName) -> list[Column]:
    """Route a manually entered grade to exactly one of ``score``, ``multiscore`` and ``literal_grade``.

    A score that isn't a plain number falls back to ``literal_grade`` to avoid data loss.
    """
    grade = non_blank(grade)
    grade_type = as_column(grade_type)
    score = F.when(
        grade_type == "Score",
        full_match_or_null(grade, PLAIN_NUMBER).try_cast("double"),
    )
    multiscore = F.when(grade_type == "Multiscore", grade)
    literal_grade = F.when(score.isNull() & multiscore.isNull(), grade)
    return [
        score.alias("score"),
        multiscore.alias("multiscore"),
        literal_grade.alias("literal_grade"),
    ]


def count_countries_abroad(distinct_countries: ColumnOrName) -> Column:
    """Count foreign countries of study or work. The home country is often missing, so one is assumed to be home."""
    return F.greatest(as_column(distinct_countries) - 1, F.lit(0)).cast("bigint")
