"""freshet: keep predictive models fresh as data arrives, on Spark.

Sensor series, tabular records and JSON message logs become labelled
training tables (remaining-useful-life labels, sliding sequence windows,
scaled, crossed and indexed features); models are trained and tuned with
MLlib, tables and streams are scored, model versions are compared with exact
metrics, and retraining follows bursts of readings or counts of messages.
Everything runs as DataFrame jobs, ML Pipelines and Structured Streaming.
"""

__version__ = "0.1.0"
