"""Column expressions, and the array arithmetic that runs inside training and scoring tasks."""
