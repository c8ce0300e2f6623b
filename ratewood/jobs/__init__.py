"""Batch jobs that read stored input, write stored output and are safe to rerun."""
