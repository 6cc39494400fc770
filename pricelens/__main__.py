"""Entry point for ``python -m pricelens`` and ``spark-submit``."""

from pricelens.cli import main

if __name__ == "__main__":
    main()
