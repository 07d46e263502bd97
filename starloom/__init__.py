"""starloom: raw event logs, song catalogs and traveller arrival records turned into
star schemas, query-shaped tables and data-quality reports with PySpark.

Subpackages:

- ``sources``   readers for the raw inputs (JSON trees, CSV folders, staged slices)
- ``functions`` column expressions (time parts, key hashes, text cleaning)
- ``operators`` reusable DataFrame operators (dedupe, lookups, loads, layout, checks)
- ``plans``     the tables and queries built from the operators
- ``streaming`` incremental refresh of the tables as new log files arrive
"""

__version__ = "0.1.0"
