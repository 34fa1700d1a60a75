"""Ready-made jobs over a data folder of stored tables.

``jobs`` holds the batch jobs and ``streams`` the Structured Streaming and
refresh jobs; each is ``job(spark, data_dir, **params) -> DataFrame``.
``sql/`` holds DuckDB reference SQL stating what most jobs return.
"""
