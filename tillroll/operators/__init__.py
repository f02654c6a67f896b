"""Reusable DataFrame operators: cleaning, lookup joins, report aggregates, ordering and more."""
