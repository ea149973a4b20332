"""Reusable DataFrame operators: ordering, relational helpers and data-quality checks."""
