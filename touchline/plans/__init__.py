"""Table builders and query jobs: bronze, silver, gold, reports and insights."""
