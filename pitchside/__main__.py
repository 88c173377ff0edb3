"""CLI entry point for `python -m pitchside` and spark-submit."""

from pitchside.cli import main

if __name__ == "__main__":
    main()
