"""End-to-end batch jobs that apply operators to the given inputs and write to output locations."""
