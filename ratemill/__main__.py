import sys

from ratemill.cli import main

sys.exit(main())
