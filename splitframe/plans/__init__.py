"""End-to-end jobs that compose operators to read inputs, write results and produce a report."""
