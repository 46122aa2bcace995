"""Plans: analytical views, reports and the load jobs built from the operators."""
