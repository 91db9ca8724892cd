"""Reading, validating and storing ticks and messages."""
