"""Reusable DataFrame operators: guards, versions, reshaping, checks, ratings."""
