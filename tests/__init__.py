"""Tests for the courselens package."""
