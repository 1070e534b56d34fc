"""Column expressions: rules, repairs, the landing line codec and message texts."""
