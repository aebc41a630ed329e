import sys

from lendmart.cli import main

sys.exit(main())
