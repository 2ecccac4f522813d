"""Ready-made jobs over a folder of feed tables.

Each job takes ``(spark, tables_dir)``, reads the order, activity, research
and price feeds stored there as Parquet and returns a DataFrame. Jobs that
maintain the warehouse write it under the session's checkpoint folder
(``spark.checkpoint.dir``), a location shared by the whole cluster.
"""
