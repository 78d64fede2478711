"""Write jobs: register lots, clients and quotations, admit shrinkage, merge
header changes and cascade deletes.

Each job has lazy helpers that only build DataFrames (``registered_lots``,
``new_clients``, ``registered_quote_lines``, ``admission_decisions``,
``merged_headers``, ``remaining_lines``) and a job function that writes the
new rows or table versions to a folder and returns what it wrote.
"""
