"""Entry point for `python -m lotflow.llm` and for spark-submit."""

from lotflow.llm.cli import main

if __name__ == "__main__":
    main()
