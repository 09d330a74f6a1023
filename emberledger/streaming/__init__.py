"""Structured Streaming jobs that keep stored tables up to date.

Reports may arrive years late and must still be processed, so no job sets a watermark.
"""
