"""arenaflow: turn fetched esports API responses into a keyed analytics warehouse on Spark.

The library follows the life of one API response through the load:

fetch (``sources.http``) -> responses -> records (``operators.records``) ->
ordered fixed-size packages (``operators.packaging``) -> package store with
retention (``operators.retention``) -> typed warehouse rows
(``operators.mapping``) -> one row per key (``operators.keys``) -> warehouse
tables (``plans.loads``, ``plans.refresh``) -> reports (``plans.*``).

Every step is a DataFrame -> DataFrame function; sinks write Parquet.
"""

__version__ = "0.1.0"
