"""Fleet telemetry lakehouse jobs on Apache Spark.

Raw broker records of vehicle readings and two CSV dimension landings flow
through a raw layer (``bronze``), a cleaned layer (``silver``) and reporting
tables (``gold``).  Every step is a ``DataFrame -> DataFrame`` function that
works on batch and streaming inputs alike; the ``plans`` package composes them
into the published tables and reports.
"""

__version__ = "0.1.0"
