"""Data sources for site records: the registry API, the landing area and the raw datasets."""
