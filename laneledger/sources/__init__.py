"""Readers that turn raw exports and stored feed tables into typed DataFrames."""
