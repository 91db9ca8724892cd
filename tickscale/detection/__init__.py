"""Trend detectors and the ordered scan that runs them over many series in parallel."""
