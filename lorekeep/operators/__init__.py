"""DataFrame operators: index building and checks, search, graph ranking, page extraction."""
