"""practice_atlas: GP-practice directory analytics on Apache Spark.

The library turns stored web pages of a GP-practice directory, and the
per-postcode listing, details and review files a collector writes, into
comparison tables: one row per postcode and listed practice with its contact
details, opening hours and review statistics. Every job is a Spark DataFrame
plan, so one run serves any number of postcodes.

Layout:

* ``functions``  - column expressions (postcodes, URLs, text cleaning, dates).
* ``sources``    - table readers and the CSV / JSON file formats.
* ``operators``  - DataFrame -> DataFrame building blocks (fetch resolution,
  page extraction, summaries, data-quality checks).
* ``plans``      - end-to-end jobs over a folder of tables.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
