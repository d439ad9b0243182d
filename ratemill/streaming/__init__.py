"""Structured Streaming jobs that keep warehouse tables up to date.

Each function returns a writer with its checkpoint location set. Add a trigger and start it, or pass it to
:func:`ratemill.streaming.runner.run_available_now`. No job uses a watermark, because corrections must be applied
however late they arrive. Batches may arrive out of order, and replaying a batch after a restart is idempotent.
"""
