"""Model parameters and the arithmetic that a task applies to one batch of rows."""
