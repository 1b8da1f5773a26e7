"""Structured Streaming jobs that incrementally update warehouse tables.

None of the jobs use a watermark, because payments can arrive weeks late and must still be counted.
Results are therefore independent of micro-batch boundaries and job restarts.
"""
