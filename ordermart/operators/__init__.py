"""DataFrame-to-DataFrame operators of the warehouse.

Nothing here reads or writes storage: every function takes DataFrames and
returns a lazily planned DataFrame, so Catalyst can prune columns, push
filters into the scans and combine the steps of a job into few stages.
"""
