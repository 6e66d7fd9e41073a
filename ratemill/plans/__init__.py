"""Jobs that orchestrate the operators, reading from and committing to warehouse tables.

Every job is idempotent and returns a small dictionary summarizing what it did.
"""
