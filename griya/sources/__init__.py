"""I/O for input tables, CSV files, stores and the shared scratch folder."""
