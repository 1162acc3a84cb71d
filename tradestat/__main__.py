"""``python -m tradestat``: see :mod:`tradestat.cli`."""

import sys

from tradestat.cli import main

sys.exit(main())
