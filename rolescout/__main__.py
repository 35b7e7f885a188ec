import sys

from rolescout.cli import main

sys.exit(main())
