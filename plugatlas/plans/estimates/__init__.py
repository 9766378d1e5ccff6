"""Approximate results from sketches and samples, for when an exact result is not worth the shuffle cost."""
