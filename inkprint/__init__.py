"""inkprint: authorship attribution from function-word usage, on Spark."""
