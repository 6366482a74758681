import sys

from caretime.cli import main

sys.exit(main())
