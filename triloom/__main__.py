"""CLI entry point. Run ``python -m triloom`` or pass this file to ``spark-submit``."""

from triloom.cli import main

if __name__ == "__main__":
    main()
