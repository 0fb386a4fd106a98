"""Transitive closure of program-to-core mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshape.operators.graphs import reachable
from lakeshape.operators.joins import flag_matching, semi_join
from lakeshape.sources import open_tables
from lakeshape.sources.schemas import ACTIVE


def program_core_closure(spark: SparkSession, source: str) -> DataFrame:
    """Return every core reachable from each program through active mappings, with the minimum hop count.

    The dimension inherits names over one hop only, so rows with more hops show the chains it misses. A program
    that reaches itself is part of a cycle, and ``is_final`` flags cores with no outgoing mapping.
    """
    tables = open_tables(spark, source)
    edges = tables.entity("program_core").filter(ACTIVE).select("program_id", "core_id")
    for endpoint in ("program_id", "core_id"):
        edges = semi_join(
            edges,
            tables.entity("program").selectExpr(f"programid AS {endpoint}"),
            endpoint,
        )
    closure = reachable(edges).toDF("program_id", "core_id", "hops")
    mapped_programs = closure.filter("hops = 1").selectExpr("program_id AS core_id")
    return flag_matching(closure, mapped_programs, "core_id", "goes_on").selectExpr(
        "program_id", "core_id", "hops", "NOT goes_on AS is_final"
    )
