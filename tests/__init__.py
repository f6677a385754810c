"""Tests for the larder library."""
