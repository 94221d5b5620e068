"""Reusable DataFrame operators: classification, keyed inserts, top-k, ordered lag."""
