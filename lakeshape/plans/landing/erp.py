"""Ingest ERP ledger data into the landing zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.operators.columns import conform_schema, move_keys_first, union_all
from lakeshape.plans.landing.entities import load_entity_specs, land_entities
from lakeshape.sources import open_tables
from lakeshape.sources.lake import Lake
from lakeshape.sources.piecewise import ResumableDataset
from lakeshape.sources.schemas import LEDGER_POSTING

_CONTROL_SCHEMA = "dataareaid string, accountnum string, amountmst decimal(18,2), accountname string, txt string"


def ingest_erp_entities(
    spark: SparkSession,
    source: str,
    lake: str | None = None,
    entities: Sequence[str] | None = None,
) -> DataFrame:
    """Ingest the chart of accounts and the postings.

    Returns control totals of the landed files per entity and company, for reconciliation with the source.
    """
    tables = open_tables(spark, source)
    target = Lake.open(spark, lake)
    with target.run("Landing of ledger entities", "ingest_erp_entities") as run:
        landed = land_entities(
            tables,
            load_entity_specs(spark, "erp", entities),
            target.landing("erp"),
            run,
        )
    entity_dfs = [
        conform_schema(output.read(keep_empty=True), _CONTROL_SCHEMA).withColumn(
            "entity", F.lit(output.dataset)
        )
        for output in landed
    ]
    return (
        union_all(entity_dfs)
        .groupBy("entity", "dataareaid")
        .agg(
            F.count("*").alias("landed_rows"),
            F.count_distinct(F.nullif("accountnum", F.lit(""))).alias("accounts"),
            F.sum("amountmst").alias("amount_total"),
            F.sum(F.length(F.concat_ws("", "accountname", "txt"))).alias("text_chars"),
        )
    )


def get_resumable_postings_dataset(lake: Lake, extract: str) -> ResumableDataset:
    """Return the resumable landing dataset for the given postings extract."""
    return ResumableDataset(
        lake.landing("erp"), f"LEDGERTRANS.{extract}", LEDGER_POSTING.keys
    )


def land_postings_resumably(
    spark: SparkSession,
    source: str,
    lake: str | None = None,
    extract: str = "full",
    max_pieces: int | None = None,
) -> DataFrame:
    """Ingest the postings in batches, resuming where the previous run for the same ``extract`` stopped.

    ``max_pieces`` limits the batches per run, for example to fit a maintenance window. Returns the rows
    landed so far. Use a new ``extract`` name, such as the date, to ingest the postings again.
    """
    postings = open_tables(spark, source).entity("posting")
    dataset = get_resumable_postings_dataset(Lake.open(spark, lake), extract)
    dataset.land(
        postings,
        "Resumable landing of ledger postings",
        "land_postings_resumably",
        max_pieces,
    )
    return dataset.read(move_keys_first(postings, LEDGER_POSTING.keys).schema)
