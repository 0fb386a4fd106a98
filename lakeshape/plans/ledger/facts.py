"""The ledger postings fact table, stored as Parquet and partitioned by year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeshape.operators.columns import empty_as_null
from lakeshape.operators.joins import lookup
from lakeshape.operators.labels import decode_enum
from lakeshape.plans.ledger.accounts import ACCOUNT_TYPES
from lakeshape.plans.ledger.reports import with_company
from lakeshape.sources import open_tables
from lakeshape.sources.lake import Lake, PublishedDataset
from lakeshape.sources.schemas import LEDGER_ACCOUNT, LEDGER_POSTING

DATASET = "LedgerPostings"


def build_posting_facts(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per posting with its company, year, and account name and type (the minimum if duplicated)."""
    join_keys = ["company", "accountnum"]
    account_lookup = (
        with_company(empty_as_null(accounts))
        .groupBy(join_keys)
        .agg(
            F.lit(True).alias("charted"),
            F.min("accountname").alias("accountname"),
            decode_enum(F.min("accountpltype"), ACCOUNT_TYPES).alias(
                "ledger_account_type"
            ),
        )
    )
    return lookup(
        with_company(empty_as_null(postings)), account_lookup, join_keys, hot=True
    ).selectExpr(
        "dataareaid",
        "recid",
        "company",
        "year(transdate) AS posting_year",
        "transdate",
        "voucher",
        "accountnum",
        "charted IS NOT NULL AS in_chart",
        "accountname",
        "ledger_account_type",
        "dimension",
        "txt",
        "amountmst",
        "currencycode",
        "createddatetime",
    )


def _booking_year_filter(year: int | None) -> Column:
    """Build a filter for ``year`` directly on ``transdate`` to allow predicate pushdown."""
    posting_date = F.col("transdate")
    return (
        posting_date.isNull()
        if year is None
        else posting_date.between(f"{year:04d}-01-01", f"{year:04d}-12-31")
    )


def _write(facts: DataFrame, path: str, *partition_by: str) -> int:
    observation = Observation()
    facts.observe(observation, F.count("*").alias("rows")).write.parquet(
        path, partitionBy=list(partition_by) or None
    )
    return observation.get["rows"]


def ledger_posting_facts(
    spark: SparkSession,
    source: str,
    lake: str | None = None,
    landed: bool = False,
    years: Sequence[int | None] | None = None,
) -> DataFrame:
    """Publish and return the ``LedgerPostings`` table: all postings, enriched with account name and type.

    If ``years`` is given, only those partitions are overwritten; ``None`` in the list selects undated postings.
    Filters on ``posting_year`` use partition pruning. If ``landed`` is set, inputs are read from the landing zone.
    """
    target = Lake.open(spark, lake)
    tables = open_tables(spark, source)
    landing = target.landing("erp")
    zone = target.process("erp")
    postings = (
        LEDGER_POSTING.apply(landing.read("LEDGERTRANS"))
        if landed
        else tables.entity("posting")
    )
    accounts = (
        LEDGER_ACCOUNT.apply(landing.read("LEDGERTABLE"))
        if landed
        else tables.entity("account")
    )
    facts = build_posting_facts(postings, accounts)
    path = zone.path(DATASET)
    row_count = 0
    with target.run("Fact table of ledger postings", "ledger_posting_facts") as run:
        if years is None:
            row_count = _write(facts, run.drafts.begin(path), "posting_year")
        for year in dict.fromkeys(years or ()):
            partition_path = f"{path}/posting_year={'__HIVE_DEFAULT_PARTITION__' if year is None else year}"
            row_count += _write(
                facts.filter(_booking_year_filter(year)).drop("posting_year"),
                run.drafts.begin(partition_path),
            )
        run.published.append(PublishedDataset(zone, DATASET, facts.schema, row_count))
    return spark.read.schema(facts.schema).parquet(path).select(facts.columns)
