"""Entry point for `python -m marketpanel` and `spark-submit marketpanel/__main__.py`."""

import sys

from marketpanel.cli import main

if __name__ == "__main__":
    sys.exit(main())
