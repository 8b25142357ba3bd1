"""keelson: market-risk, text-corpus and panel-survey analytics as Spark jobs.

Every operator takes and returns DataFrames. Jobs in :mod:`keelson.plans`
read a folder of Parquet tables and return the result DataFrame; the
operators they compose live in :mod:`keelson.operators`.
"""

__version__ = "0.1.0"
