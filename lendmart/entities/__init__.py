"""Borrower entity resolution: name matching, master records and groups connected by shared loans and projects."""
