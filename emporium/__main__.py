import sys

from emporium.cli import main

sys.exit(main())
