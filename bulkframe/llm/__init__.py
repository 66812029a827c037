"""Operators that turn raw documents into training data, one module for each."""
