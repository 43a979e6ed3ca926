"""fleetlens: vehicle-telemetry analytics on Spark.

The library turns raw sensor messages into typed readings, enriches them with
the fleet dimensions (cars, models, colours), flags speeding, over-revving and
wrong-gear readings, and summarises those alerts in event-time windows.  Every
transform is a ``DataFrame -> DataFrame`` function, so the same code runs in
batch jobs and in Structured Streaming queries.
"""

__version__ = "0.1.0"
