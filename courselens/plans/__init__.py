"""End-to-end batch jobs that read sources, apply operators and write the results."""
