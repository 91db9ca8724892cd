"""Models trained on trends and reversals. Only aggregates and coefficients reach the driver."""
