"""Query plans over the stored tables, each a function of (spark, tables_dir).

``tables_dir`` is a folder holding one Parquet table per name (``sale_messages``,
``csv_exports``, ``legacy_new_products``, ``legacy_stats``).
"""
