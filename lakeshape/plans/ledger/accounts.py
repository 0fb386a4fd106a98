"""The ledger account dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.operators.columns import empty_as_null
from lakeshape.operators.labels import decode_enum
from lakeshape.sources import open_tables
from lakeshape.sources.lake import Lake
from lakeshape.sources.schemas import LEDGER_ACCOUNT

# Ledger account type labels, keyed by code.
ACCOUNT_TYPES = {
    0: "Profit and loss",
    1: "Revenue",
    2: "Cost",
    3: "Balance",
    4: "Asset",
    5: "Liability",
    6: "Header",
    7: "Empty header",
    8: "Page header",
    9: "Total",
    10: "Group total",
}


def build_account_dimension(accounts: DataFrame) -> DataFrame:
    """Uppercase company codes, decode account types and deduplicate the accounts."""
    return (
        empty_as_null(accounts, ["accountnum", "accountname"])
        .select(
            F.upper("dataareaid").alias("dataareaid"),
            "accountnum",
            "accountname",
            decode_enum("accountpltype", ACCOUNT_TYPES).alias("ledger_account_type"),
        )
        .distinct()
    )


def ledger_accounts(
    spark: SparkSession, source: str, lake: str | None = None, landed: bool = False
) -> DataFrame:
    """Publish and return the account dimension. If ``landed`` is set, read the accounts from the landing zone."""
    target = Lake.open(spark, lake)
    if landed:
        accounts = LEDGER_ACCOUNT.apply(target.landing("erp").read("LEDGERTABLE"))
    else:
        accounts = open_tables(spark, source).entity("account")
    with target.run("Ledger account dimension", "ledger_accounts") as run:
        dimension = run.publish(
            target.process("erp"), "LedgerAccounts", build_account_dimension(accounts)
        )
    return dimension.read(keep_empty=True)
