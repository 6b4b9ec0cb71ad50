"""Structured Streaming versions of the jobs whose results are needed between batch builds.

None of them uses a watermark, because late-arriving rows must never be dropped.
"""
