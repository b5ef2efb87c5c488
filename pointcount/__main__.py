"""CLI entry point. Run ``python -m pointcount``, or pass this file to ``spark-submit``."""

from pointcount.cli import main

if __name__ == "__main__":
    main()
