"""Tables maintained incrementally with Structured Streaming.

Late events are always counted, so no job uses a watermark, and each table converges to its batch
equivalent regardless of micro-batch order or size. A micro-batch processes only the affected keys
or days. All writes are idempotent, so a job restarted with the same folder resumes without data
loss or double counting.
"""
