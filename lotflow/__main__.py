"""Entry point for `python -m lotflow` and for spark-submit."""

from lotflow.cli import main

if __name__ == "__main__":
    main()
