"""Entry point for ``python -m inboxframe`` and ``spark-submit``."""

from inboxframe.cli import main

if __name__ == "__main__":
    main()
