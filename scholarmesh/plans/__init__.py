"""End-to-end jobs built from the operators, one module per family of jobs."""
