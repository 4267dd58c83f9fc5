"""Default planning assumptions shared by the jobs."""

# Sea level rise in metres. Ground at exactly this elevation counts as flooded.
SEA_LEVEL = 12

# Values of the `place` tag that identify a settlement.
SETTLEMENT_CLASSES = ("city", "town", "village", "hamlet")

# Fraction of the population evacuated by sea when a harbour is closer than any safe city.
SEA_SHARE = 0.25
SEA_DESTINATION = "Waterworld"
