"""Data sources and sinks: tables, CSV, data generators and versioned output directories."""
