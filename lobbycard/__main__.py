"""Entry point for ``python -m lobbycard`` and ``spark-submit``."""

import sys

from lobbycard.cli import main

sys.exit(main())
