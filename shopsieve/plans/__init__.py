"""End-to-end jobs: entity cleanses, the file gate and the extraction chain."""
