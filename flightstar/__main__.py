"""Entry point for `python -m flightstar` and spark-submit."""

from flightstar.cli import main

if __name__ == "__main__":
    main()
