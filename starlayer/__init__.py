"""starlayer: sighting reports from raw web pages to a queryable star schema, on Spark.

The package is organised by role:

* ``functions``  - Column expressions (date parsing, calendar, moon, keys, HTML text).
* ``sources``    - readers for the input tables and HTML pages, the stored-table sink,
                   and the commit-log views of stored tables.
* ``operators``  - DataFrame -> DataFrame steps: cleaning, star building, geocoding and
                   the reporting queries.
* ``plans``      - composite jobs (full and incremental refresh) and the job functions
                   that read a source folder and return a result.
* ``streaming``  - Structured Streaming versions of the landing and cleaning jobs.
"""

__version__ = "0.1.0"
