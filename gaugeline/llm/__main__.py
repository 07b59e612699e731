"""Entry point for ``python -m gaugeline.llm`` and ``spark-submit``."""

from gaugeline.llm.commands import main

if __name__ == "__main__":
    main()
