"""End-to-end batch jobs that orchestrate the pipeline phases."""
