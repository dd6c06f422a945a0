"""Entry point for ``python -m assetlife`` and for ``spark-submit``."""

from assetlife.cli import main

if __name__ == "__main__":
    main()
