"""Estimators and fitted models."""
