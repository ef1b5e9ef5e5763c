"""Entry point for ``python -m cohorts`` and for ``spark-submit``."""

from cohorts.cli import main

if __name__ == "__main__":
    main()
