"""The ELT stages (bronze, silver, gold), the cursor, history and audits."""
