"""Operators for preparing training text: each takes and returns DataFrames
and runs over whole texts of whole tables."""
