"""Command-line interface with one subcommand per job and named query."""
