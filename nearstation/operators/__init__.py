"""DataFrame operators: catalog, cleaning, quality gates, spatial search, selection, audits."""
