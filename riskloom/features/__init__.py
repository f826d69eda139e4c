"""Applicant feature definitions and feature matrix assembly."""
