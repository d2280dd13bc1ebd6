"""Entry point for `python -m tickertone` and `spark-submit`."""

from tickertone.cli import main

if __name__ == "__main__":
    main()
