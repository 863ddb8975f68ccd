import sys

from molino.cli import main

sys.exit(main())
