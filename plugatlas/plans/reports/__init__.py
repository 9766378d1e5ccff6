"""Reports on the current snapshot. Unlike the gold views, these count each connector exactly once."""
