"""Entry point for ``python -m waferline`` and for ``spark-submit``."""

from waferline.cli import main

if __name__ == "__main__":
    main()
