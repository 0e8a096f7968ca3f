"""Entry point for ``python -m tollmark`` and ``spark-submit``."""

from tollmark.cli import main

if __name__ == "__main__":
    main()
