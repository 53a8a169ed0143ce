"""Entry point for ``python -m sparkathlon``."""

from sparkathlon.cli import main

main()
