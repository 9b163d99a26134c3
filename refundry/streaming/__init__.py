"""Incrementally maintained results that tolerate out-of-order, late and duplicate export lines."""
