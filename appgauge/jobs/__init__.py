"""Scheduler entry points. Each job reads its sources, writes its output and returns the result.

Jobs are idempotent and take dates as arguments instead of reading the system clock.
"""
