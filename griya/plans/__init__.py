"""End-to-end jobs that read sources and write outputs."""
