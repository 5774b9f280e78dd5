"""Price models: splitting, encoding, fitting, validating, selecting and tuning with MLlib."""
