"""DataFrame-to-DataFrame operators over the registry, ledger, sources and targets."""
