"""Distributed building blocks shared by the reports and jobs."""
