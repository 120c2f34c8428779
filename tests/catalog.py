"""Catalog of CLI commands to check against their reference SQL queries."""

from staywise.cli import discover_commands

COMMANDS = discover_commands()
