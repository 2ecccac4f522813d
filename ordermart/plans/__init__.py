"""Warehouse storage and the load flows that maintain it: snapshot backfill,
daily increments and the legacy multi-feed backfill."""
