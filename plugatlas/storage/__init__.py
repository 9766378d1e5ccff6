"""Storage layer for results. Writes never delete files: new data is written alongside the old, then swapped in."""
