"""Structured Streaming queries that keep warehouse tables up to date.

Every query has a checkpoint inside its warehouse and an idempotent sink, so it can be stopped at
any point and restarted without losing or duplicating rows. No query sets a watermark, because
figures can be revised years later and late data must never be dropped.

By default, a query processes all available input and then stops, which suits scheduled runs. Given
an ``interval`` such as ``"1 minute"``, it keeps running with that processing-time trigger.
"""
