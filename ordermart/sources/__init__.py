"""Readers and writers at the edge of the warehouse: feed tables, CSV
extracts bound by header name, and relational database export."""
