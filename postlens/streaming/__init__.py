"""Structured Streaming jobs: ingest of post lines, the raw line table,
live hashtag results, stream-fed dimension loads and the warehouse refresh.

Every query keeps its progress in a checkpoint under the shared folder, so
a stopped or failed query resumes without losing or repeating input.  None
uses a watermark: posts can arrive days late and must still land in their
own hour, so duplicates are detected against stored tables instead of in
time-bounded state.
"""
