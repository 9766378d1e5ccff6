"""Spatial analysis of sites: time zones, neighbours, duplicate detection, density and fast-charging coverage."""
