"""Tests for the corpus operators. All texts, pages, addresses and insults in these tests are synthetic."""
