"""CLI that exposes library functions as commands and their parameters as options."""
