"""CLI entry point for ``python -m panelcast`` and ``spark-submit``."""

from panelcast.cli import main

if __name__ == "__main__":
    main()
