"""CLI entry point for `python -m fieldsieve` and `spark-submit`."""

from fieldsieve.cli import main

if __name__ == "__main__":
    main()
