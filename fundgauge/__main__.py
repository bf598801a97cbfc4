"""Entry point for ``python -m fundgauge`` and ``spark-submit``."""

from fundgauge.cli import main

if __name__ == "__main__":
    main()
