"""parcelflow: last-mile parcel delivery analytics on Spark.

Order status and reports, on-time performance against business-day
deadlines, stop counting, driver time allocation, piece-rate and hourly
pay, timecard audits and ingestion of saved tracking pages, written as
DataFrame transformations that Catalyst plans and Spark distributes.

Sub-packages:

* ``sources``   -- reading the operational tables and writing result stores
* ``functions`` -- Column-level helpers (names, rounding, time, text)
* ``operators`` -- reusable relational and domain operators on DataFrames
* ``plans``     -- named queries and end-to-end jobs over a data folder
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
