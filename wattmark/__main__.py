"""CLI entry point for `python -m wattmark`."""

from wattmark.cli import main

if __name__ == "__main__":
    main()
