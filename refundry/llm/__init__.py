"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this package. ``jobs`` applies the operators to a directory of tables.
"""

from refundry.session import register_pickle_by_value

register_pickle_by_value(__name__)
