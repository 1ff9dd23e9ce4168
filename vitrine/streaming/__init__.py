"""Streaming jobs.

Late data must never be dropped, so a watermark cannot be used to bound a state store. State is kept in tables
instead, and every micro-batch is idempotent: results stay correct after a replay or even the loss of the checkpoint.
"""
