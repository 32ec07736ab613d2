"""Domain-neutral DataFrame operators: keys, rules and clocks are parameters."""
