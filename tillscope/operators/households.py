"""Households: accounts linked, directly or transitively, by a shared phone or e-mail address."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.model import AMOUNT_SUM
from tillscope.plans.components import connected_components
from tillscope.plans.joins import prepare_skew_join
from tillscope.plans.lineage import materialize


def account_links(personal_data: DataFrame, max_holders: int) -> DataFrame:
    """Build an edge from each account with a shared contact to that contact's lowest customer id.

    A contact shared by more than ``max_holders`` accounts is treated as a placeholder and ignored.
    """
    contact_values = F.array(
        "customer_primary_phone",
        F.translate("customer_primary_email", ascii_uppercase, ascii_lowercase),
    )
    contacts = personal_data.select(
        F.col("customer_id").alias("source"),
        F.posexplode(contact_values).alias("kind", "contact"),
    )
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(F.count("*").alias("holders"), F.min("source").alias("target"))
        .filter(F.col("holders").between(2, max_holders))
    )
    return contacts.join(
        prepare_skew_join(shared_contacts), ["kind", "contact"]
    ).select("source", "target")


def customer_households(
    personal_data: DataFrame, receipts: DataFrame, max_holders: int = 10
) -> DataFrame:
    """Return each customer's household id (its lowest customer id), size and total spend."""
    components = connected_components(account_links(personal_data, max_holders))
    spend = receipts.groupBy("customer_id").agg(
        F.sum("transaction_summ").alias("spend")
    )
    members = materialize(
        personal_data.select("customer_id")
        .join(components.toDF("customer_id", "component"), "customer_id", "left")
        .join(spend, "customer_id", "left")
        .withColumn("component", F.coalesce("component", "customer_id"))
    )
    households = members.groupBy("component").agg(
        F.min("customer_id").alias("household_id"),
        F.count("*").alias("household_size"),
        F.zeroifnull(F.sum("spend")).cast(AMOUNT_SUM).alias("household_spend"),
    )
    return members.join(prepare_skew_join(households), "component").drop(
        "component", "spend"
    )
