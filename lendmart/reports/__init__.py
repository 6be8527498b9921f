"""Portfolio and currency analysis on the loan book. ``jobs`` holds the runnable entry points."""
