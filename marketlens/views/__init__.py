"""The five analytical views used by the dashboard and most reports."""
