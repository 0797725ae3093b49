"""Readers and writers: stored tables, landed API pages, paged-reader selection."""
