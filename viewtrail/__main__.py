"""Entry point for ``python -m viewtrail`` and for spark-submit."""

from viewtrail.cli import main

if __name__ == "__main__":
    main()
