"""Entry point for ``python -m gaugeline`` and ``spark-submit``."""

from gaugeline.cli.main import main

if __name__ == "__main__":
    main()
