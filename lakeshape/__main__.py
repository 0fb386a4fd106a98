"""Entry point for ``python -m lakeshape`` and spark-submit."""

from lakeshape.cli import main

if __name__ == "__main__":
    main()
