"""Entry point for ``python -m deckwise``."""

from deckwise.cli import main

main()
