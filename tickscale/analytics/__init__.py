"""Batch analytics implemented as DataFrame transformations.

Functions accept the raw tick archive or a raw message log as their tick or message input. They
filter out invalid rows and deduplicate the rest.
"""
