"""Film-rental store: the normalised database, its sales star and reports."""
