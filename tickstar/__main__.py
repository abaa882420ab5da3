"""Entry point for ``python -m tickstar`` and ``spark-submit``."""

from tickstar.cli import main

if __name__ == "__main__":
    main()
