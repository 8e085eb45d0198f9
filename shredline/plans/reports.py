"""Reports over the tables that customer ingestion leaves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shredline.plans.ingestion import customer_run


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per customer: accounts, balance, amount billed, devices and tickets."""
    return overview(customer_run(spark, data_dir).tables)


def overview(tables: dict[str, DataFrame]) -> DataFrame:
    """Each table is summed up per customer before the join, so no row counts twice and a
    customer with very many rows adds one row to it."""
    per_customer = {
        "Accounts": [F.count(F.lit(1)).alias("accounts"), F.sum("balance").alias("balance")],
        "Billing": [F.sum("total_amount").alias("total_billed")],
        "Devices": [F.count(F.lit(1)).alias("devices")],
        "Tickets": [F.count(F.lit(1)).alias("tickets")],
    }
    out = tables["Customers"].select("customer_id", "first_name", "last_name")
    for name, sums in per_customer.items():
        out = out.join(tables[name].groupBy("customer_id").agg(*sums), "customer_id", "left")
    none = F.lit(0).cast("bigint")
    return out.select("customer_id", "first_name", "last_name", F.coalesce("accounts", none).alias("accounts"), "balance",
                      "total_billed", F.coalesce("devices", none).alias("devices"), F.coalesce("tickets", none).alias("tickets"))


def usage_against_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of the plan's data, call and message limits used in every period."""
    tables = customer_run(spark, data_dir).tables
    return usage_shares(tables["Usage"], tables["Plans"])


def _share(used: str, limit: str) -> Column:
    return F.when(F.col(limit) != 0, F.col(used).cast("double") / F.col(limit))


def usage_shares(usage: DataFrame, plans: DataFrame) -> DataFrame:
    """Usage divided by the limit of its plan; NULL where either is missing or the limit is 0."""
    key = ["customer_id", "account_id", "plan_id"]
    limits = plans.select(*key, "data_limit_gb", "call_minutes", "sms_limit")
    return usage.join(limits, key).select(
        *key, "period", _share("data_used_gb", "data_limit_gb").alias("data_share"),
        _share("call_minutes_spent", "call_minutes").alias("calls_share"), _share("sms_sent", "sms_limit").alias("sms_share"))
