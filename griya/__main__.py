"""Entry point for running the package with ``python -m griya`` or ``spark-submit``."""

from griya.cli import main

if __name__ == "__main__":
    main()
