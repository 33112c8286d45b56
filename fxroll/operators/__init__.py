"""DataFrame-to-DataFrame operators: roll-ups, windows, verification, store upkeep."""
