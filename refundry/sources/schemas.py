"""Explicit schemas for all inputs. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_MONEY = DecimalType(18, 2)

TICKET_COLUMNS = (
    "ticket_id",
    "source_system",
    "created_at",
    "first_response_at",
    "resolved_at",
    "status",
    "contact_channel",
    "urgency",
    "language_code",
    "customer_id",
    "order_id",
    "product_sku",
    "agent_id",
    "assigned_team",
    "transfers",
    "csat_score",
    "refund_amount_inr",
    "refund_reason_code",
    "replacement_issued",
    "customer_message",
    "agent_notes",
)

SHEET_COLUMNS = (
    "ticket_id",
    "existing_prediction",
    "human_label",
    "human_confidence",
    "evidence_basis",
    "evidence_source",
    "reasoning",
    "policy_reference",
    "correct",
    "review_notes",
    "reviewer_type",
)

# Column order of an exported review sheet: evidence, reviewer input fields, then the prediction.
SHEET_EVIDENCE_COLUMNS = (
    "sheet_row",
    "ticket_id",
    "refund_amount_inr",
    "refund_reason_code",
    "replacement_issued",
    "agent_id",
    "created_at",
    "order_id_basis",
    "product_name",
    "other_tickets_same_order",
    "customer_message",
    "agent_notes",
)
SHEET_REVIEWER_COLUMNS = (
    "human_label",
    "human_confidence",
    "evidence_basis",
    "evidence_source",
    "reasoning",
    "policy_reference",
    "reviewer_type",
    "correct",
    "review_notes",
)
SHEET_LAYOUT = (*SHEET_EVIDENCE_COLUMNS, *SHEET_REVIEWER_COLUMNS, "existing_prediction")


def build_schema(*columns: str | tuple[str, DataType]) -> StructType:
    """Build a schema from (name, type) pairs and bare column names, which default to ``StringType``."""
    typed_columns = (
        (column, StringType()) if isinstance(column, str) else column
        for column in columns
    )
    return StructType(
        [StructField(name, data_type) for name, data_type in typed_columns]
    )


SCHEMAS = {
    "ticket_export": build_schema(
        *TICKET_COLUMNS, ("export_seq", LongType()), ("exported_at", TimestampNTZType())
    ),
    "shop_orders": build_schema(
        "order_id",
        "customer_id",
        "sku",
        ("order_date", DateType()),
        "channel",
        ("qty", IntegerType()),
        ("order_value_inr", _MONEY),
        "lot_code",
    ),
    "shop_customers": build_schema("customer_id", "name", "care_plus", "signup_date"),
    "products": build_schema(
        "sku",
        "product_name",
        "family",
        ("retail_price_inr", _MONEY),
        ("unit_cost_inr", _MONEY),
    ),
    "agent_roster": build_schema(
        ("roster_line", LongType()),
        "agent_id",
        "name",
        "team",
        "site",
        "shift",
        ("tier", IntegerType()),
        ("from_date", DateType()),
        ("to_date", DateType()),
    ),
    "text_rules": build_schema(
        ("rule_order", LongType()),
        "rule_set",
        "rule_label",
        "cue_pattern",
        ("acceptable_codes", ArrayType(StringType())),
    ),
    "review_labels": build_schema(
        ("review_line", LongType()), ("sheet_id", LongType()), *SHEET_COLUMNS
    ),
    "sample_labels": build_schema(
        "ticket_id",
        "sample_name",
        "sample_group",
        "predicted_class",
        "reviewer_exception_class",
        "predicted_topic",
        "reviewer_topic",
        "note",
    ),
    "landed_files": build_schema(("drop_id", LongType()), "file_name", "file_text"),
    "file_manifest": build_schema(("drop_id", LongType()), "entry"),
}

# Columns that the jobs require to be non-null.
REQUIRED_COLUMNS = {
    "ticket_export": ("ticket_id", "source_system"),
    "shop_orders": ("order_id", "order_date"),
    "shop_customers": ("customer_id",),
    "products": ("sku",),
    "agent_roster": ("agent_id", "from_date", "tier"),
    "text_rules": ("rule_order", "rule_set", "rule_label", "cue_pattern"),
    "review_labels": ("review_line", "sheet_id"),
    "sample_labels": ("sample_name",),
    "landed_files": ("drop_id", "file_name"),
    "file_manifest": ("drop_id",),
}

# The five source tables and their file names in a CSV delivery.
DELIVERY_FILES = {
    "ticket_export": "tickets.csv",
    "shop_orders": "orders.csv",
    "shop_customers": "customers.csv",
    "products": "products.csv",
    "agent_roster": "agents.csv",
}

# The unique key of each lookup table.
LOOKUP_KEYS = {
    "shop_orders": "order_id",
    "shop_customers": "customer_id",
    "products": "sku",
}

# Columns that record source row order. CSV deliveries omit them, so line numbers are assigned on read.
LINE_NUMBER_COLUMNS = {"ticket_export": "export_seq", "agent_roster": "roster_line"}
