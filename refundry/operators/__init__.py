"""Generic, skew-tolerant DataFrame operators with no refund-specific logic."""
