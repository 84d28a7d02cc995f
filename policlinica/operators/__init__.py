"""Generic relational building blocks: write modes, key assignment, bounded joins, graph and pair counts."""
