"""Structured Streaming jobs over arriving invoice lines.

Each job reads the line stream with the declared schema; the aggregate and
alert jobs drop copies (equal ``invoice_id`` and ``loaded_at``) with state
bounded by a watermark on arrival time, and every job writes idempotent
per-batch outputs: every output row
carries its batch id, so a batch replayed after a failure rewrites the same
rows and readers drop the repeats. Progress lives in the checkpoint folder;
a restarted job resumes from it.
"""
