"""Entry point for the corpus CLI, run with ``python -m closebook.llm`` or ``spark-submit``."""

from closebook.llm.cli import main

if __name__ == "__main__":
    main()
