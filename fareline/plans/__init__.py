"""Composed jobs: staging and core models, analytic queries and loads."""
