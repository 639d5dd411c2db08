"""End-to-end jobs that read files or tables, run the operators and write the results."""
