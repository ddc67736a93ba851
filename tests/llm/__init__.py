"""Tests for the corpus operators. All texts, chats and pages used in them are synthetic."""
