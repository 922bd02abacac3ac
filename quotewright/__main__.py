import sys

from quotewright.cli import main

sys.exit(main())
