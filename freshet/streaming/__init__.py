"""Structured Streaming jobs: ingest, bursts, online scoring, triggers, retraining, evaluation."""
