"""Data quality checks for raw documents, loaded records, balances, exchange rates and country reference lists."""
