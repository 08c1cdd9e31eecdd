"""Jobs and queries built from the sources, functions and operators."""
