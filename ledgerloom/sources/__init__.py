"""Readers for stored tables, statement files and play payloads, and the writable table store."""
