"""Tests for the corpus operators. All texts, addresses and credentials in these tests are synthetic."""
