"""Enrich tickets with order, product, customer and agent data. Lookups never add or drop tickets or impute values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Literal

from pyspark.sql import DataFrame

from refundry.functions.sql import recode
from refundry.operators.frames import (
    coalesce_if_small,
    with_columns,
    union_by_name,
    aggregate,
)
from refundry.operators.joins import (
    PrecountedHotKeys,
    HotKeyProvider,
    HotKeys,
    fits_broadcast,
    latest_as_of,
    lookup_join,
    lookup_effective,
)
from refundry.operators.membership import bloom_might_contain

# ``order_id`` infers missing order ids, and ``order`` then adds the details of the referenced or inferred order.
Lookup = Literal["order_id", "order", "product", "customer", "agent"]

ORDER_OUTCOMES = ("order_id", "order_id_not_found", "fallback_cust_sku", "unmatched")
ROSTER_OUTCOMES = ("in_window", "outside_window", "agent_not_in_roster")

# Ticket columns used as lookup join keys, in addition to the creation time.
KEY_COLUMNS = ("order_id", "customer_id", "product_sku", "agent_id")

ORDER_COLUMNS = (
    "order_id",
    "order_join",
    "order_date",
    "order_channel",
    "qty",
    "order_value_inr",
    "lot_code",
    "order_cust_mismatch",
    "order_sku_mismatch",
)
PRODUCT_COLUMNS = ("product_name", "family", "retail_price_inr", "unit_cost_inr")
CUSTOMER_COLUMNS = ("care_plus", "signup_date")
ROSTER_COLUMNS = (
    "agent_name",
    "agent_team",
    "agent_tier",
    "agent_site",
    "agent_shift",
    "roster_match",
)

# Reviewer-facing label for how a ticket was matched to its order.
ORDER_BASIS = recode(
    "order_join",
    {"order_id": "quoted on ticket", "fallback_cust_sku": "inferred (customer+SKU)"},
    "none",
)

# Fallback join keys for tickets without an order id. The inference date is null for all other tickets.
_PURCHASE_KEY = ("customer_id", "product_sku")
_ORDER_INFERENCE_KEY = (*_PURCHASE_KEY, "_day")
_INFERENCE_DATE = "IF(order_id IS NULL, CAST(created_at AS DATE), NULL)"


class LookupKeyStats:
    """The join key values that will be looked up, and the hot keys among them.

    ``lines`` are parsed export lines or stored tickets. They must include the tickets and be cheap to scan.
    """

    def __init__(self, lines: DataFrame) -> None:
        self.lines = with_columns(lines, _day=_INFERENCE_DATE)
        single_column_keys = ([key] for key in KEY_COLUMNS if key in lines.columns)
        self.hot = HotKeys(
            self.lines, _ORDER_INFERENCE_KEY, _PURCHASE_KEY, *single_column_keys
        )


class _HotOrderKeys:
    """Hot key provider for order ids, covering both referenced and inferred orders.

    An inferred order can be hot only if its (customer, product) pair is hot. The as-of join is therefore rerun for
    the hot pairs only, with each inference key weighted by its row count.
    """

    def __init__(self, demand: LookupKeyStats, orders: DataFrame) -> None:
        self._demand, self._orders = demand, orders

    def hashes(self, key: Sequence[str]) -> list[int]:
        is_hot = self._demand.hot.condition(_PURCHASE_KEY)
        inferred_orders = _infer_orders(self._demand.lines, self._orders, among=is_hot)
        order_counts = aggregate(
            inferred_orders, ["_inferred AS order_id"], askers="sum(askers)"
        )
        return [
            *self._demand.hot.hashes(key),
            *PrecountedHotKeys(order_counts, "askers").hashes(key),
        ]


def _join_dimension(
    tickets: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    hot_keys: HotKeyProvider,
) -> DataFrame:
    return lookup_join(
        tickets,
        dimension,
        on,
        scatter_by="ticket_id",
        keys_like=hot_keys,
        short_keys=True,
    )


def _infer_orders(
    lines: DataFrame, orders: DataFrame, among: str = "true"
) -> DataFrame:
    """Return the ``_inferred`` order id and row count (``askers``) per inference key of lines without an order id."""
    events = orders.selectExpr(
        "customer_id",
        "sku AS product_sku",
        "order_date AS _day",
        "order_id AS _inferred",
    )
    missing_order = lines.filter(f"order_id IS NULL AND {among}")
    return latest_as_of(
        missing_order,
        events.filter(among),
        _PURCHASE_KEY,
        day="_day",
        value="_inferred",
        count="askers",
    )


def _filter_candidate_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return a superset of the candidate orders for inference, using a Bloom filter if too large to broadcast."""
    if fits_broadcast(orders):
        return orders
    key_hashes = lines.filter("order_id IS NULL").selectExpr(
        "xxhash64(customer_id, product_sku)"
    )
    return orders.filter(bloom_might_contain("xxhash64(customer_id, sku)", key_hashes))


def get_required_lookups(columns: Iterable[str]) -> list[Lookup]:
    """Return the lookups needed to produce these columns of the canonical fact table, in execution order."""
    columns_by_lookup: dict[Lookup, Sequence[str]] = {
        "order_id": (*ORDER_COLUMNS, "order_inferred"),
        "order": [name for name in ORDER_COLUMNS if name != "order_id"],
        "customer": CUSTOMER_COLUMNS,
        "agent": ROSTER_COLUMNS,
        "product": PRODUCT_COLUMNS,
    }
    required = set(columns)
    return [
        name
        for name, output_columns in columns_by_lookup.items()
        if required.intersection(output_columns)
    ]


def filter_relevant_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the orders referenced by the raw export lines, plus the candidates for inferring missing order ids."""
    fallback_keys = lines.filter("order_id IS NULL").selectExpr(
        "customer_id", "product_sku AS sku"
    )
    key_dfs = (lines.select("order_id"), fallback_keys)
    return union_by_name(
        *(
            lookup_join(orders, df.distinct(), df.columns, how="left_semi")
            for df in key_dfs
        )
    ).distinct()


def infer_orders(
    tickets: DataFrame, orders: DataFrame, demand: LookupKeyStats
) -> DataFrame:
    """Fill a missing ``order_id`` with the customer's latest order of the product as of the ticket's creation date.

    ``order_inferred`` flags the rows that were filled.
    """
    inferred_orders = _infer_orders(
        demand.lines, _filter_candidate_orders(orders, demand.lines)
    ).drop("askers")
    keyed_tickets = with_columns(tickets, _day=_INFERENCE_DATE)
    return with_columns(
        _join_dimension(
            keyed_tickets, inferred_orders, _ORDER_INFERENCE_KEY, demand.hot
        ),
        order_id="coalesce(order_id, _inferred)",
        order_inferred="_inferred IS NOT NULL",
    ).drop("_day", "_inferred")


def add_order_details(
    tickets: DataFrame, orders: DataFrame, demand: LookupKeyStats
) -> DataFrame:
    """Add the order columns and flag referenced orders that are unknown or mismatched. Run after ``infer_orders``."""
    details = orders.withColumnsRenamed(
        {"customer_id": "_buyer", "sku": "_bought", "channel": "order_channel"}
    )
    is_direct_match = "NOT order_inferred AND _found IS NOT NULL"
    hot_keys = _HotOrderKeys(demand, orders)
    return with_columns(
        _join_dimension(
            tickets, with_columns(details, _found="true"), ["order_id"], hot_keys
        ),
        order_join="""CASE WHEN order_inferred THEN 'fallback_cust_sku'
                           WHEN order_id IS NULL THEN 'unmatched'
                           WHEN _found THEN 'order_id'
                           ELSE 'order_id_not_found' END""",
        order_cust_mismatch=f"{is_direct_match} AND (_buyer = customer_id) IS NOT TRUE",
        order_sku_mismatch=f"{is_direct_match} AND (_bought = product_sku) IS NOT TRUE",
    ).drop("_buyer", "_bought", "_found")


def add_products(
    tickets: DataFrame, products: DataFrame, demand: LookupKeyStats
) -> DataFrame:
    """Add the name, family, price and cost of the ticket's product."""
    dimension = products.selectExpr("sku AS product_sku", *PRODUCT_COLUMNS)
    return _join_dimension(tickets, dimension, ["product_sku"], demand.hot)


def add_customers(
    tickets: DataFrame, customers: DataFrame, demand: LookupKeyStats
) -> DataFrame:
    """Add the customer's service plan and sign-up date. The customer name is excluded from the fact table."""
    dimension = customers.selectExpr("customer_id", *CUSTOMER_COLUMNS)
    return _join_dimension(tickets, dimension, ["customer_id"], demand.hot)


def add_agents(
    tickets: DataFrame, roster: DataFrame, demand: LookupKeyStats
) -> DataFrame:
    """Add the agent's assignment effective on the ticket's creation date, falling back to their latest assignment."""
    renames = {
        name: f"agent_{name}" for name in ("name", "team", "tier", "site", "shift")
    }
    joined = lookup_effective(
        tickets,
        coalesce_if_small(roster).withColumnsRenamed(renames),
        key="agent_id",
        day="CAST(created_at AS DATE)",
        valid_from="from_date",
        valid_to="to_date",
        tie_break="roster_line",
        scatter_by="ticket_id",
        keys_like=demand.hot,
    )
    outcome = """CASE WHEN agent_name IS NULL THEN 'agent_not_in_roster'
                      WHEN is_covered THEN 'in_window'
                      ELSE 'outside_window' END"""
    return with_columns(joined, roster_match=outcome).drop("is_covered")
