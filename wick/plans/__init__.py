"""Whole jobs over a folder of landed tables.

Every job is a function of ``(spark, data_dir)`` returning a DataFrame, where
``data_dir`` holds the landed tables as ``<name>.parquet``. Jobs that write
(stores, quarantine tables, snapshots) put their output in a fresh folder
under the session's shared checkpoint folder and return what they wrote.
"""
