"""Structured Streaming jobs.

Store events can arrive days late or with years of clock skew, so these jobs set no event-time
watermark: it would drop late rows, and a single future-dated row would cause all others to be
dropped. Results are independent of arrival order, micro-batch boundaries and restarts.
"""
