"""Job entry points, each run on a directory of source tables: ``job(spark, data_dir) -> DataFrame``.

Jobs that write tables also accept a ``warehouse_dir``. If it is omitted, they use a scratch
warehouse in the cluster's checkpoint directory, which lasts until the application ends.
"""
