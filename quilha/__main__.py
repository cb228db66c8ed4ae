import sys

from quilha.cli import main

sys.exit(main())
