"""Jobs: each function takes a SparkSession and the folder that holds the
input tables (``landing_posts.parquet``, ``search_pages.parquet``,
``post_lines.parquet``, ``search_terms.parquet``) and returns the result as a
DataFrame.  Jobs that write (tables, streams, JSON lines) do so under a fresh
folder inside the shared folder named by ``spark.checkpoint.dir`` and return
what they read back.

Modules that state a result in plain SQL keep it beside the job as a
constant; the tests run that SQL in DuckDB over the same tables and compare.
"""
