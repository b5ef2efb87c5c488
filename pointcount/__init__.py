"""Cleaning and analysis of bird point-count records on Apache Spark.

``functions`` and ``operators`` are the generic building blocks, ``sources`` reads and writes
files, ``plans`` and ``models`` transform records into result tables, and ``jobs`` and
``streaming`` run those transformations from source to sink.
"""

__version__ = "0.1.0"
