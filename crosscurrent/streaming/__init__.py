"""Streaming jobs that incrementally update published tables as files, records and replies arrive.

Records may arrive months late and must still be processed, so no job sets a watermark. Every
micro-batch is applied idempotently, so a job can restart from its checkpoint after any interruption
without losing or duplicating rows.
"""
