"""Structured Streaming jobs that update warehouse tables as files arrive.

No job uses a watermark, because a bar may arrive a year late and must still be processed. Merges
are idempotent, so a micro-batch replayed after a restart has no effect.
"""
