"""Refund reconciliation and audit for support-ticket exports, on Apache Spark."""

from refundry.audit import Audit
from refundry.desk import Desk
from refundry.explorer import RunExplorer
from refundry.policy import Policy

__all__ = ["Audit", "Desk", "Policy", "RunExplorer"]
