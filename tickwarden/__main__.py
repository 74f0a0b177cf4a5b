import sys

from tickwarden.cli import main

sys.exit(main())
