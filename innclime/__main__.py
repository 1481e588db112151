"""CLI entry point for ``python -m innclime`` and ``spark-submit``."""

from innclime.cli import main

if __name__ == "__main__":
    main()
