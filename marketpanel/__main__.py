import sys

from marketpanel.cli import main

sys.exit(main())
