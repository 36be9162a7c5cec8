"""Structured Streaming jobs. Each resumes from its checkpoint with exactly-once semantics.

None of them sets a watermark: resubmitted quotes and late claims must be recognised however late
they arrive, so state is retained indefinitely.
"""
