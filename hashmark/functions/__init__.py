"""Reusable column expressions shared by batch jobs, models and streaming queries."""
