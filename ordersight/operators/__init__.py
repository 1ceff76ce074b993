"""Reusable DataFrame operators: relational building blocks, order year and hour
derivation, message parsing and cleaning, market baskets, keyed upserts and
offset-sequence checks."""
