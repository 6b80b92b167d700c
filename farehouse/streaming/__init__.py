"""Structured Streaming versions of the loads and reports.

No query uses a watermark, because late trips must always be included. Each query checkpoints its progress in the
warehouse and resumes from there. Micro-batches are committed atomically and are idempotent on replay, which turns
Spark's at-least-once delivery into exactly-once results.
"""
