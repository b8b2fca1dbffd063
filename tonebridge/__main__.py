"""CLI entry point for ``python -m tonebridge`` and ``spark-submit``."""

from tonebridge.cli import main

if __name__ == "__main__":
    main()
