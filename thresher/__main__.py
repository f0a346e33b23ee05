"""CLI entry point for ``python -m thresher`` and ``spark-submit``."""

from thresher.cli import main

if __name__ == "__main__":
    main()
