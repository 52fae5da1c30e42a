"""Entry point for ``python -m tillwise`` and for ``spark-submit``."""

from tillwise.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
