"""An order data warehouse with history tracking, built on PySpark: Data Vault loads, a star schema and reports."""
