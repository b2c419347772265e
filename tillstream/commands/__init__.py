"""CLI commands. Each command is a function whose parameters are exposed as options."""
