"""CLI entry point for ``python -m courselens`` and ``spark-submit``."""

from courselens.cli import main

if __name__ == "__main__":
    main()
