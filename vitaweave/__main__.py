"""Entry point for ``python -m vitaweave`` and ``spark-submit``."""

from vitaweave.cli import main

if __name__ == "__main__":
    main()
