"""Relational building blocks of the loads, written with the DataFrame API."""

from pollbook.operators.guards import if_empty, missing
from pollbook.operators.keys import assign_ids, first_per_key
from pollbook.operators.lookups import left_lookup

__all__ = ["assign_ids", "first_per_key", "if_empty", "left_lookup", "missing"]
