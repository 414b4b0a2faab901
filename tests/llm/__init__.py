"""Tests for the corpus operators, jobs and pipeline."""
