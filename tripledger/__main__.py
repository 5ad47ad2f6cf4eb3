"""``python -m tripledger``: the same commands as ``tripledger/cli.py``."""

import sys

from tripledger.cli import main

sys.exit(main())
