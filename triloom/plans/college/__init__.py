"""Pipelines for the college dataset: students, instructors, classes and enrolments."""
