"""Entry point for ``python -m stowline`` and ``spark-submit``."""

from stowline.cli import main

if __name__ == "__main__":
    main()
