"""Entry point for ``python -m playmill`` and ``spark-submit``."""

from playmill.cli import main

if __name__ == "__main__":
    main()
