"""CLI entry point for `python -m dinemart` and `spark-submit`."""

from dinemart.cli import main

if __name__ == "__main__":
    main()
