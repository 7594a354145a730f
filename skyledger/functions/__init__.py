"""Column expressions shared by the operators (all JVM-side but the JSON readers)."""

from skyledger.functions.columns import (
    at_time, base36_ref, canon, class_name, collated, json_fields, json_number, json_object,
    json_valid, left_join_spread, order_key, token_hash,
)

__all__ = ["at_time", "base36_ref", "canon", "class_name", "collated", "json_fields", "json_number",
           "json_object", "json_valid", "left_join_spread", "order_key", "token_hash"]
