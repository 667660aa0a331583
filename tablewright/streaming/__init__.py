"""Structured Streaming jobs that keep tables up to date as crawls and exports arrive.

The jobs use no watermarks because late records must never be dropped. Their results are therefore
independent of micro-batch boundaries, arrival order and restarts.
"""
