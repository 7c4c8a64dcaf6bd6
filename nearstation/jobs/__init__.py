"""Runnable jobs: each takes a SparkSession and the folder of input tables.

Jobs read the five input tables (``station_lines``, ``inventory_lines``,
``station_files``, ``daily_rows``, ``search_requests``) from that folder,
run one operator or pipeline over all of their rows and return a
DataFrame. Jobs that write tables put them in a fresh folder under the
session's ``spark.checkpoint.dir``.
"""
