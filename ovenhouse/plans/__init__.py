"""Table jobs: bronze, silver, gold, checks and reports, built from the operators."""
