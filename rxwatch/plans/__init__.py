"""Runnable plans: each function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding the source tables as ``<name>.parquet``.
Plans that persist results write under the shared work folder (see
``rxwatch.session.work_path``) and return the table read back.
"""
