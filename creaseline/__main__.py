"""CLI entry point for `python -m creaseline`."""

from creaseline.cli import main

main()
