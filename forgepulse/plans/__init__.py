"""Whole jobs: each takes a folder of input tables and the job's parameters.

The functions here read ``<tables_dir>/<table>.parquet``, run the transforms of
``forgepulse.operators`` and return a DataFrame. Jobs that write (ingest, table
maintenance, model build) do their writes before returning and return what
they wrote, read back.

Where a query's result can be stated in plain SQL, the module also carries
that SQL as a constant named after the query (``<NAME>_SQL``). It runs on any
SQL engine over the same tables and serves as an independent check.
"""
