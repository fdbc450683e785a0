"""Test suite for the wakeline library."""
