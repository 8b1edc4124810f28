"""Row rules, table validators, business derivations and reorder steps."""
