"""paxflow: passenger-flow forecasting and staffing analytics on Spark.

Flight schedules become passenger load per 30-minute window and zone; load becomes
staffing requirements and alerts; people-counter readings are reconciled with the
forecast and fed back into calibration and training. Every operator is a DataFrame
transformation keyed by ``site_id``, so one job covers many airports.
"""

__version__ = "0.1.0"
