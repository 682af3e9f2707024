"""End-to-end analyses over a folder of shop tables.

Each ``run_*`` function takes a session and the folder holding ``shoppers``, ``purchases``,
``shopper_import`` and ``status_updates`` as Parquet, and returns the report as a lazy
DataFrame. The DataFrame-level functions beside them take and return DataFrames, so the
same analyses run on any source.
"""
