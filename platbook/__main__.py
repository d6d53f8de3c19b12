import sys

from platbook.cli import main

sys.exit(main())
