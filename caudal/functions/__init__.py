"""Column expressions. Each function returns a ``Column`` and stays inside whole-stage codegen."""
