"""Batch jobs: the attendance mart, the warehouse report, refreshes and monitors."""
