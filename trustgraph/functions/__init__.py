"""Column-level building blocks, all made of Spark's built-in expressions."""

from trustgraph.functions.ratings import normalize_rating, rating_is_valid, signed_score
from trustgraph.functions.tokens import explode_tokens, filter_by_token, select_field, split_tokens

__all__ = [
    "explode_tokens", "filter_by_token", "normalize_rating", "rating_is_valid",
    "select_field", "signed_score", "split_tokens",
]
