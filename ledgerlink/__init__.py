"""Contractor records and invoice reconciliation as Spark DataFrame jobs.

``ledgerlink.plans`` holds the jobs as functions of DataFrames, ``ledgerlink.jobs``
binds them to a folder of Parquet inputs, and ``ledgerlink.streaming`` keeps some of
them up to date from streams.
"""

__version__ = "0.1.0"
