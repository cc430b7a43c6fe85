"""The named jobs.  Each is a function of ``(spark, tables_dir)`` returning a DataFrame.

``tables_dir`` is a folder of Parquet tables named ``<table>.parquet``: the lake
tables (buyers, shop_orders, order_lines, payments, reviews, products,
sellers, geolocation, category_names) and ``feed_files``, the landing folders'
files as rows (path, modification_time, length, content).  Jobs that write --
lake partitions, archives, extracted files, checkpoints -- write below the
session's ``spark.checkpoint.dir``, in a fresh folder per run.
"""
