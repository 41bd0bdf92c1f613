"""Entry point for ``python -m viewmart`` and ``spark-submit``."""

from viewmart.cli import main

if __name__ == "__main__":
    main()
