"""Reusable DataFrame operators: relational helpers, profiling aggregates, JSON message
handling, skew-safe ranking, connected components, frequency summaries and item-pair
products."""
