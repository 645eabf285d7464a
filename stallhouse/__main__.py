"""Entry point for ``python -m stallhouse``; can also be passed to ``spark-submit``."""

from stallhouse.cli import main

if __name__ == "__main__":
    main()
