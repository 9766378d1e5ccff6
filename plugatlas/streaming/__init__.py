"""Structured Streaming jobs over the landing area and the edit feed.

Edits can arrive days late and must still be processed, so these jobs do not set a watermark. Their results are
independent of arrival order and micro-batch size.
"""
