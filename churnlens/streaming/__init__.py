"""Structured Streaming jobs: the speed layer, the raw audit tap, live
totals, streamed submission publishing and streamed request answers."""
