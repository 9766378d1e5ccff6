"""Incremental merges that apply batches of edits to stored tables without a full rebuild."""
