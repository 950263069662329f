"""Plans: the daily catalog sync and its variants, built from the operators."""
