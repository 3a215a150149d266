"""End-to-end jobs that read persisted input and write their results to an output folder."""
