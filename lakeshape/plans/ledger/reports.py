"""Reports on ledger postings. Company codes have inconsistent casing, so they are uppercased before comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshape.operators.aggregates import MONEY_TOTAL, money_total
from lakeshape.operators.joins import flag_matching
from lakeshape.operators.profiling import estimate_distinct, estimate_money_quantiles
from lakeshape.sources import open_tables


def with_company(df: DataFrame) -> DataFrame:
    """Add a ``company`` column containing the uppercased company code."""
    return df.withColumn("company", F.upper("dataareaid"))


def turnover_aggregates() -> list[Column]:
    """Return aggregate expressions for the ``postings`` count and the positive ``debit`` and ``credit`` totals."""
    return [
        F.count("*").alias("postings"),
        money_total(F.expr("greatest(amountmst, 0)")).alias("debit"),
        money_total(F.expr("greatest(-amountmst, 0)")).alias("credit"),
    ]


def ledger_trial_balance(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly debits and credits per account, with the running balance and account name.

    The window runs over pre-aggregated totals, so even a high-volume account contributes only one row per month.
    """
    tables = open_tables(spark, source)
    account_keys = ["company", "accountnum"]
    monthly_totals = (
        with_company(tables.entity("posting").filter("transdate IS NOT NULL"))
        .groupBy(*account_keys, F.trunc("transdate", "month").alias("month_start"))
        .agg(*turnover_aggregates())
    )
    running_balance = F.sum(F.expr("debit - credit")).over(
        Window.partitionBy(account_keys).orderBy("month_start")
    )
    names = (
        with_company(tables.entity("account"))
        .groupBy(account_keys)
        .agg(F.min("accountname").alias("accountname"))
    )
    return (
        monthly_totals.withColumn("closing_balance", running_balance.cast(MONEY_TOTAL))
        .join(names, account_keys, "left")
        .select(
            *account_keys,
            "month_start",
            "accountname",
            "postings",
            "debit",
            "credit",
            "closing_balance",
        )
    )


def ledger_voucher_check(spark: SparkSession, source: str) -> DataFrame:
    """Return vouchers that are unbalanced, have a null amount, or use an account not in their company's chart.

    The join precedes the aggregation, so with a small chart of accounts only partial voucher totals are shuffled.
    """
    tables = open_tables(spark, source)
    postings = with_company(tables.entity("posting").filter("voucher IS NOT NULL"))
    return (
        flag_matching(
            postings,
            with_company(tables.entity("account")),
            ["company", "accountnum"],
            "charted",
        )
        .groupBy("company", "voucher")
        .agg(
            F.count("*").alias("postings"),
            money_total("amountmst").alias("imbalance"),
            F.expr("count_if(amountmst IS NULL) AS null_amounts"),
            F.expr("count_if(NOT charted) AS unknown_accounts"),
        )
        .filter("imbalance <> 0 OR null_amounts > 0 OR unknown_accounts > 0")
    )


def approx_amount_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and exact maximum absolute posting amount per company in one scan."""
    postings = with_company(
        open_tables(spark, source).entity("posting").filter("amountmst IS NOT NULL")
    )
    abs_amount = F.abs("amountmst")
    return (
        postings.groupBy("company")
        .agg(
            F.count("*").alias("postings"),
            estimate_money_quantiles(abs_amount, [0.5, 0.9, 0.99]).alias("sizes"),
            F.max(abs_amount).alias("max_size"),
        )
        .selectExpr(
            "company",
            "postings",
            "sizes[0] AS p50",
            "sizes[1] AS p90",
            "sizes[2] AS p99",
            "max_size",
        )
    )


def approx_distinct_profile(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the distinct count of each postings column in a single scan."""
    return estimate_distinct(open_tables(spark, source).entity("posting"))
