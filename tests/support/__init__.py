"""Test helpers and simple, unoptimised reference implementations for validating the library."""
