"""``python -m basketry <job> <data_dir>``: see :mod:`basketry.cli`."""

import sys

from .cli import main

sys.exit(main())
