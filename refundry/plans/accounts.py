"""Accounts linked by tickets that reference another account's orders. A group is a lead for review, not a finding."""

from __future__ import annotations

from pyspark.sql import DataFrame

from refundry.functions.sql import sum_counts, total
from refundry.operators.components import connected_components
from refundry.operators.frames import aggregate
from refundry.operators.joins import lookup_join, lookup_join_stored
from refundry.plans.refunds import COUNT_AND_VALUE


def find_linked_accounts(tickets: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each linked account with its group's lowest id, size and refund totals. Expects materialised ``tickets``."""
    buyers = orders.selectExpr("order_id", "customer_id AS buyer")
    ticket_buyers = lookup_join_stored(
        tickets, buyers, ["order_id"], scatter_by="ticket_id", how="inner"
    )
    members = connected_components(
        ticket_buyers.select("customer_id", "buyer")
    ).withColumnRenamed("node", "customer_id")
    customer_refunds = aggregate(
        tickets.filter("has_refund"), ["customer_id"], **COUNT_AND_VALUE
    )
    groups = aggregate(
        lookup_join(members, customer_refunds, ["customer_id"]),
        ["component"],
        group_id="min(customer_id)",
        group_size="count(*)",
        group_refunds=sum_counts("refund_count"),
        group_refund_value=total("refund_value"),
    )
    return lookup_join_stored(
        members, groups, ["component"], scatter_by="customer_id"
    ).drop("component")
