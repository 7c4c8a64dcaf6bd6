"""Nearest weather-station search over daily station records, built on Spark.

The package turns raw station metadata, per-station daily files and a log of
delivered daily records into a searchable station catalog and clean daily
temperature series, judges every station's record against quality gates, and
answers any number of location searches with the nearest qualifying station.
Every step is a DataFrame transformation of built-in Spark expressions.
"""

from nearstation.policy import QualityPolicy, current_year

__all__ = ["QualityPolicy", "current_year"]
