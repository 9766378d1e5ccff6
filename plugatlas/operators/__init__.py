"""Distributed operators shared across jobs."""
